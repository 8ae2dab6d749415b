SELECT c.category, l.label, c.year, c.count
FROM (SELECT tag AS category, TRY_CAST(year AS INTEGER) AS year, count(*)::BIGINT AS count
      FROM (SELECT unnest(string_split(categories, ' ')) AS tag,
                   string_split(versions[1].created, ' ')[4] AS year
            FROM paper_meta)
      WHERE starts_with(tag, 'cs.') AND TRY_CAST(year AS INTEGER) IS NOT NULL
      GROUP BY 1, 2) c
LEFT JOIN category_labels l ON l.category = c.category
ORDER BY c.category, c.year
