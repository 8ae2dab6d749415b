SELECT split_part(tag, '.', 1) AS main_category, year, count(*) AS count
FROM (SELECT unnest(string_split(categories, ' ')) AS tag,
             string_split(versions[1].created, ' ')[4] AS year
      FROM paper_meta)
GROUP BY 1, 2
ORDER BY main_category, year NULLS FIRST
