SELECT TRY_CAST(year AS INTEGER) AS year, sum(count)::BIGINT AS count
FROM (SELECT string_split(versions[1].created, ' ')[4] AS year, count(*) AS count FROM paper_meta GROUP BY 1)
WHERE TRY_CAST(year AS INTEGER) IS NOT NULL
GROUP BY 1
ORDER BY 1
