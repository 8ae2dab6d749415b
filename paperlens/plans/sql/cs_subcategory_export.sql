SELECT tag AS category, count(*) AS count
FROM (SELECT unnest(list_distinct(list_filter(string_split(categories, ' '), lambda t: starts_with(t, 'cs.')))) AS tag
      FROM paper_meta)
GROUP BY 1
