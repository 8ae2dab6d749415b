WITH tags AS (
  SELECT DISTINCT id, tag FROM (SELECT id, unnest(string_split(categories, ' ')) AS tag FROM paper_meta) WHERE tag <> ''),
sizes AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
shared AS (
  SELECT x.tag AS a, y.tag AS b, count(*) AS papers FROM tags x JOIN tags y ON x.id = y.id AND x.tag < y.tag GROUP BY 1, 2)
SELECT a AS category_a, b AS category_b, papers, papers / (p.n + q.n - papers) AS overlap
FROM shared JOIN sizes p ON p.tag = a JOIN sizes q ON q.tag = b
