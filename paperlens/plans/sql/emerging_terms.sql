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
years AS (
  SELECT id AS doc_id, min(CASE WHEN regexp_full_match(y, '[0-9]{4}') THEN CAST(y AS INTEGER) END) AS year
  FROM (SELECT id, string_split(versions[1].created, ' ')[4] AS y FROM paper_meta) GROUP BY id),
dated AS (
  SELECT corpus, doc_id, year >= 2020 AS recent FROM docs JOIN years USING (doc_id) WHERE year BETWEEN 2014 AND 2024),
totals AS (
  SELECT corpus, count(*) FILTER (NOT recent) AS e, count(*) FILTER (recent) AS r FROM dated GROUP BY corpus),
found AS (
  SELECT corpus, term, count(*) FILTER (NOT recent) AS early_docs, count(*) FILTER (recent) AS recent_docs
  FROM tf JOIN dated USING (corpus, doc_id) WHERE regexp_full_match(term, '[A-Za-z]+') GROUP BY 1, 2),
rising AS (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY recent_docs * e - early_docs * r DESC, term) AS rank
  FROM found JOIN totals USING (corpus) WHERE e > 0 AND r > 0 AND recent_docs * e > early_docs * r)
SELECT corpus, rank, term, early_docs, recent_docs, recent_docs / r - early_docs / e AS rise FROM rising WHERE rank <= 100
