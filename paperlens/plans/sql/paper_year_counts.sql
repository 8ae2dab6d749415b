SELECT string_split(versions[1].created, ' ')[4] AS year, count(*) AS count
FROM paper_meta
GROUP BY 1
