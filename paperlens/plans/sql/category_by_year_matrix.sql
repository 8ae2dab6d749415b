WITH top AS (
  SELECT category, CAST(row_number() OVER (ORDER BY count DESC, category) AS INTEGER) AS rank
  FROM (SELECT tag AS category, count(*) AS count
        FROM (SELECT unnest(list_distinct(list_filter(string_split(categories, ' '), lambda t: starts_with(t, 'cs.')))) AS tag
              FROM paper_meta) GROUP BY 1)
  QUALIFY rank <= 5),
ty AS (
  SELECT tag AS category, TRY_CAST(year AS INTEGER) AS year
  FROM (SELECT unnest(string_split(categories, ' ')) AS tag,
               string_split(versions[1].created, ' ')[4] AS year FROM paper_meta))
SELECT top.rank, ty.category, CAST(ty.year AS INTEGER) AS year, count(*) AS count
FROM ty JOIN top USING (category)
WHERE ty.year BETWEEN 2014 AND 2024
GROUP BY 1, 2, 3
ORDER BY rank, year
