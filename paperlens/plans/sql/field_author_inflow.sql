WITH years AS (
  SELECT id, min(CASE WHEN regexp_full_match(y, '[0-9]{4}') THEN CAST(y AS INTEGER) END) AS year
  FROM (SELECT id, string_split(versions[1].created, ' ')[4] AS y FROM paper_meta) GROUP BY id),
names AS (
  SELECT DISTINCT id, p[1] || ' ' || p[2] AS name FROM (SELECT id, unnest(authors_parsed) AS p FROM paper_meta)
  WHERE p[1] IS NOT NULL AND p[2] IS NOT NULL),
fields AS (
  SELECT DISTINCT id, string_split(tag, '.')[1] AS field
  FROM (SELECT id, unnest(string_split(categories, ' ')) AS tag FROM paper_meta) WHERE tag <> ''),
written AS (SELECT id, name, year FROM names JOIN years USING (id) WHERE year IS NOT NULL),
here AS (SELECT DISTINCT field, year, name FROM written JOIN fields USING (id)),
started AS (SELECT name, min(year) AS y FROM written GROUP BY name),
joined AS (SELECT name, field, min(year) AS y FROM here GROUP BY name, field)
SELECT field, year, count(*) AS authors, count(*) FILTER (s.y = year) AS newcomers,
       count(*) FILTER (s.y < year AND j.y = year) AS movers, count(*) FILTER (j.y < year) AS "returning"
FROM here JOIN started s USING (name) JOIN joined j USING (name, field) GROUP BY field, year
