WITH ty AS (
  SELECT split_part(tag, '.', 1) AS main_category, year
  FROM (SELECT unnest(string_split(categories, ' ')) AS tag,
               string_split(versions[1].created, ' ')[4] AS year FROM paper_meta)),
top AS (
  SELECT main_category, row_number() OVER (ORDER BY n DESC, main_category) AS rank
  FROM (SELECT main_category, count(*) AS n FROM ty GROUP BY 1)
  QUALIFY rank <= 10),
cells AS (
  SELECT main_category, TRY_CAST(year AS INTEGER) AS year, count(*) AS count
  FROM ty JOIN top USING (main_category)
  WHERE TRY_CAST(year AS INTEGER) BETWEEN 2004 AND 2024
  GROUP BY 1, 2),
pos AS (
  SELECT top.main_category,
         row_number() OVER (ORDER BY coalesce(sum(cells.count), 0) DESC, top.main_category) AS position
  FROM top LEFT JOIN cells USING (main_category)
  GROUP BY top.main_category),
years AS (SELECT DISTINCT year FROM cells)
SELECT CAST(years.year AS INTEGER) AS year, pos.main_category, CAST(pos.position AS INTEGER) AS position,
       CAST(coalesce(cells.count, 0) AS BIGINT) AS count
FROM years CROSS JOIN pos
LEFT JOIN cells ON cells.year = years.year AND cells.main_category = pos.main_category
ORDER BY year, position
