SELECT split_part(tag, '.', 1) AS main_category, count(*) AS count
FROM (SELECT unnest(string_split(categories, ' ')) AS tag FROM paper_meta)
GROUP BY 1
ORDER BY count DESC, main_category
