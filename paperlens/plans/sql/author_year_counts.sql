SELECT a[1] || ' ' || a[2] AS author, year, count(*) AS count
FROM (SELECT unnest(authors_parsed) AS a, string_split(versions[1].created, ' ')[4] AS year FROM paper_meta)
GROUP BY 1, 2
