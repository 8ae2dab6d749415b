SELECT c.main_category, c.count, l.label
FROM (SELECT split_part(tag, '.', 1) AS main_category, count(*) AS count
      FROM (SELECT unnest(string_split(categories, ' ')) AS tag FROM paper_meta)
      GROUP BY 1) c
LEFT JOIN category_labels l ON l.category = c.main_category
