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
paper_tf AS (SELECT DISTINCT doc_id, term, tf FROM tf),
idf AS (
  SELECT term, ln(((SELECT count(DISTINCT doc_id) FROM docs) + 1) / (count(*) + 1)) AS idf FROM paper_tf GROUP BY term),
w AS (SELECT doc_id, term, tf * idf AS w FROM paper_tf JOIN idf USING (term) WHERE idf > 0),
unit AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS w FROM w),
cosines AS (
  SELECT a.doc_id, b.doc_id AS other, sum(a.w * b.w) AS cosine
  FROM unit a JOIN unit b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY 1, 2),
sizes AS (SELECT corpus, count(*) AS n FROM docs GROUP BY corpus),
fits AS (
  SELECT p.doc_id, s.corpus, own.doc_id IS NOT NULL AS own,
         round(coalesce(f.total / nullif(n - CASE WHEN own.doc_id IS NULL THEN 0 ELSE 1 END, 0), 0), 9) AS fit
  FROM (SELECT DISTINCT doc_id FROM docs) p CROSS JOIN sizes s
  LEFT JOIN docs own ON own.doc_id = p.doc_id AND own.corpus = s.corpus
  LEFT JOIN (SELECT c.doc_id, d.corpus, sum(cosine) AS total FROM cosines c JOIN docs d ON d.doc_id = c.other GROUP BY 1, 2) f
    ON f.doc_id = p.doc_id AND f.corpus = s.corpus),
best AS (
  SELECT doc_id, corpus, fit, max(fit) FILTER (own) OVER (PARTITION BY doc_id) AS own_fit, own,
         row_number() OVER (PARTITION BY doc_id, own ORDER BY fit DESC, corpus) AS r FROM fits)
SELECT doc_id, corpus AS suggested, fit, own_fit FROM best WHERE NOT own AND r = 1 AND fit > own_fit
