SELECT a[1] || ' ' || a[2] AS author, count(*) AS count
FROM (SELECT unnest(authors_parsed) AS a FROM paper_meta)
GROUP BY 1
