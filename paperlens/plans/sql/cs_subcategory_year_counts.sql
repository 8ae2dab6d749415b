SELECT tag AS category, year, count(*) AS count
FROM (SELECT unnest(string_split(categories, ' ')) AS tag,
             string_split(versions[1].created, ' ')[4] AS year
      FROM paper_meta)
WHERE starts_with(tag, 'cs.')
GROUP BY 1, 2
ORDER BY category, year NULLS FIRST
