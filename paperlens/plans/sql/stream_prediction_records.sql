WITH l AS (
  SELECT line_id, path, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM prediction_lines),
ok AS (
  SELECT * FROM l
  WHERE CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
             THEN json_type(t, '$.cluster') IN ('BIGINT', 'UBIGINT')
                  AND TRY_CAST(json_extract_string(t, '$.cluster') AS INTEGER) IS NOT NULL
             ELSE false END)
SELECT line_id,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS corpus,
       CAST(json_extract_string(t, '$.cluster') AS INTEGER) AS cluster,
       coalesce(CAST(json_extract(t, '$.keywords') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS keywords,
       coalesce(CAST(json_extract(t, '$.scores') AS DOUBLE[]), CAST([] AS DOUBLE[])) AS scores
FROM ok
