WITH tags AS (
  SELECT row_number() OVER () AS rid, tag, year
  FROM (SELECT unnest(string_split(categories, ' ')) AS tag,
               string_split(versions[1].created, ' ')[4] AS year
        FROM paper_meta)),
ordered AS (
  SELECT p, row_number() OVER (ORDER BY n DESC, p) AS o
  FROM (SELECT split_part(tag, '.', 1) AS p, count(*) AS n FROM tags GROUP BY 1)),
labelled AS (
  SELECT rid, year, arg_min(p, o) AS main_category
  FROM tags JOIN ordered ON starts_with(tags.tag, ordered.p)
  GROUP BY rid, year)
SELECT main_category, year, count(*) AS count
FROM labelled
GROUP BY 1, 2
ORDER BY main_category, year NULLS FIRST
