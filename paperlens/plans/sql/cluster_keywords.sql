WITH l AS (
  SELECT line_id, path, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM prediction_lines),
rec AS (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS corpus,
         CAST(json_extract_string(t, '$.cluster') AS INTEGER) AS cluster,
         coalesce(CAST(json_extract(t, '$.keywords') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS keywords
  FROM l
  WHERE CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
             THEN json_type(t, '$.cluster') IN ('BIGINT', 'UBIGINT')
                  AND TRY_CAST(json_extract_string(t, '$.cluster') AS INTEGER) IS NOT NULL
             ELSE false END),
kw AS (
  SELECT corpus, cluster, k AS keyword
  FROM (SELECT corpus, cluster, unnest(keywords) AS k FROM rec)
  WHERE regexp_full_match(k, '[A-Za-z]+')),
sizes AS (
  SELECT corpus, cluster, count(*) AS n_docs FROM rec GROUP BY 1, 2),
largest AS (
  SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY n_docs DESC, cluster) AS INTEGER) AS rank,
         cluster, n_docs
  FROM sizes QUALIFY rank <= 3)
SELECT corpus, cluster, CAST(row_number() OVER (PARTITION BY corpus, cluster ORDER BY count DESC, keyword) AS INTEGER) AS rank, keyword, count
FROM (SELECT corpus, cluster, keyword, count(*) AS count FROM kw WHERE (corpus, cluster) IN (SELECT (corpus, cluster) FROM largest) GROUP BY 1, 2, 3)
QUALIFY rank <= 100
