WITH records AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS copies, coalesce(string_split(categories, ' '), []) AS tags,
         string_split(versions[1].created, ' ')[4] AS year
  FROM paper_meta, (SELECT list(category) AS known FROM category_labels)),
counts AS (
  SELECT count(*) AS total,
         count(*) FILTER (copies > 1) AS repeated_id,
         count(*) FILTER (len(list_filter(tags, lambda t: t <> '')) = 0) AS no_category,
         count(*) FILTER (list_contains(tags, '') AND len(list_filter(tags, lambda t: t <> '')) > 0) AS empty_tag,
         count(*) FILTER (NOT list_has_all(known, list_filter(tags, lambda t: t <> ''))) AS unlabelled_tag,
         count(*) FILTER (NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false)) AS no_year,
         count(*) FILTER (coalesce(len(authors_parsed), 0) = 0) AS no_author,
         count(*) FILTER (len(list_filter(authors_parsed, lambda p: p[1] IS NULL OR p[2] IS NULL)) > 0) AS unnamed_author,
         count(*) FILTER (coalesce(abstract, '') = '') AS no_abstract
  FROM records)
SELECT problem, records, records / total AS share
FROM (UNPIVOT counts ON repeated_id, no_category, empty_tag, unlabelled_tag, no_year, no_author, unnamed_author,
      no_abstract INTO NAME problem VALUE records)
