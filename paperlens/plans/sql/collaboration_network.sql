WITH years AS (
  SELECT id, min(CASE WHEN regexp_full_match(y, '[0-9]{4}') THEN CAST(y AS INTEGER) END) AS year
  FROM (SELECT id, string_split(versions[1].created, ' ')[4] AS y FROM paper_meta) GROUP BY id),
names AS (
  SELECT DISTINCT id, p[1] || ' ' || p[2] AS name FROM (SELECT id, unnest(authors_parsed) AS p FROM paper_meta)
  WHERE p[1] IS NOT NULL AND p[2] IS NOT NULL)
SELECT x.name AS author_a, y.name AS author_b, count(*) AS papers, min(year) AS first_year, max(year) AS last_year
FROM names x JOIN names y ON x.id = y.id AND x.name < y.name JOIN years ON years.id = x.id GROUP BY 1, 2
