SELECT DISTINCT tag AS category
FROM (SELECT unnest(string_split(categories, ' ')) AS tag FROM paper_meta)
WHERE starts_with(tag, 'cs.')
