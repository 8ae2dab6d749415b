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
words AS (
  SELECT * FROM lem WHERE regexp_full_match(term, '\p{L}+') AND term NOT IN (SELECT word FROM stop_words)),
pairs AS (
  SELECT a.corpus, a.doc_id, a.term AS x, b.term AS y
  FROM words a JOIN words b ON a.corpus = b.corpus AND a.doc_id = b.doc_id AND b.pos = a.pos + 1),
counts AS (SELECT corpus, x, y, count(*) AS n, count(DISTINCT doc_id) AS papers FROM pairs GROUP BY ALL),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY corpus, x) AS starts, sum(n) OVER (PARTITION BY corpus, y) AS ends,
         sum(n) OVER (PARTITION BY corpus) AS total FROM counts)
SELECT corpus, x || ' ' || y AS phrase, n AS count, papers, (n - starts * ends / total) / sqrt(n) AS strength
FROM sums WHERE n * total > starts * ends
