SELECT id, CAST(p - 1 AS INTEGER) AS position, authors_parsed[p][1] || ' ' || authors_parsed[p][2] AS author,
       string_split(versions[1].created, ' ')[4] AS year
FROM (SELECT *, unnest(range(1, len(authors_parsed) + 1)) AS p FROM paper_meta WHERE len(authors_parsed) > 0)
