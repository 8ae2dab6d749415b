SELECT CAST(row_number() OVER (ORDER BY count DESC, author) AS INTEGER) AS rank, author, count
FROM (SELECT a[1] || ' ' || a[2] AS author, count(*) AS count
      FROM (SELECT unnest(authors_parsed) AS a FROM paper_meta) GROUP BY 1)
WHERE author IS NOT NULL
ORDER BY rank
LIMIT 10
