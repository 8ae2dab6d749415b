WITH ranked AS (
  SELECT id, coalesce(abstract, '') AS abstract, categories,
         row_number() OVER (PARTITION BY id ORDER BY update_date DESC NULLS LAST,
                            coalesce(abstract, '') DESC, categories DESC NULLS LAST) AS r
  FROM paper_meta),
docs AS (
  SELECT DISTINCT tag AS corpus, id AS doc_id, abstract
  FROM (SELECT id, abstract, unnest(string_split(categories, ' ')) AS tag FROM ranked WHERE r = 1)
  WHERE starts_with(tag, 'cs.')),
split AS (
  SELECT corpus, doc_id,
         regexp_extract_all(replace(abstract, chr(10), ' '), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]') AS t
  FROM docs),
tokens AS (
  SELECT corpus, doc_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token FROM split)
SELECT corpus, doc_id, pos, token FROM tokens
