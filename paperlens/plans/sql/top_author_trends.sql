WITH ay AS (
  SELECT a[1] || ' ' || a[2] AS author, string_split(versions[1].created, ' ')[4] AS year
  FROM (SELECT unnest(authors_parsed) AS a, versions FROM paper_meta)),
top AS (
  SELECT author, CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS rank
  FROM (SELECT author, count(*) AS n FROM ay WHERE author IS NOT NULL GROUP BY 1)
  QUALIFY rank <= 10)
SELECT top.rank, ay.author, CAST(TRY_CAST(ay.year AS INTEGER) AS INTEGER) AS year, count(*) AS count
FROM ay JOIN top USING (author)
WHERE TRY_CAST(ay.year AS INTEGER) IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY rank, year
