SELECT id, unnest(string_split(categories, ' ')) AS category,
       string_split(versions[1].created, ' ')[4] AS year
FROM paper_meta
