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
  SELECT corpus, doc_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token FROM split),
lem AS (
  SELECT corpus, doc_id, pos, coalesce(l.lemma, f.form) AS term
  FROM (SELECT corpus, doc_id, pos, lower(token) AS form FROM tokens) f
  LEFT JOIN lemma_forms l ON l.form = f.form),
terms AS (
  SELECT * FROM lem WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words)),
tf AS (
  SELECT corpus, doc_id, term, count(*) AS tf FROM terms GROUP BY 1, 2, 3),
m AS (SELECT corpus, count(*) AS m FROM docs GROUP BY 1),
idf AS (
  SELECT corpus, term, count(*) AS df, ln((m + 1) / (count(*) + 1)) AS idf
  FROM tf JOIN m USING (corpus) GROUP BY corpus, term, m),
w AS (
  SELECT corpus, doc_id, term, tf * idf AS score FROM tf JOIN idf USING (corpus, term))
SELECT corpus, doc_id, CAST(row_number() OVER (PARTITION BY corpus, doc_id ORDER BY pos) - 1 AS INTEGER) AS pos, term FROM terms
