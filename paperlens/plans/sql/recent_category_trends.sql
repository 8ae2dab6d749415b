WITH ty AS (
  SELECT split_part(tag, '.', 1) AS main_category, year
  FROM (SELECT unnest(string_split(categories, ' ')) AS tag,
               string_split(versions[1].created, ' ')[4] AS year FROM paper_meta)),
top AS (
  SELECT main_category, CAST(row_number() OVER (ORDER BY n DESC, main_category) AS INTEGER) AS rank
  FROM (SELECT main_category, count(*) AS n FROM ty GROUP BY 1)
  QUALIFY rank <= 10)
SELECT top.rank, ty.main_category, CAST(TRY_CAST(ty.year AS INTEGER) AS INTEGER) AS year, count(*) AS count
FROM ty JOIN top USING (main_category)
WHERE TRY_CAST(ty.year AS INTEGER) BETWEEN 2004 AND 2024
GROUP BY 1, 2, 3
ORDER BY rank, year
