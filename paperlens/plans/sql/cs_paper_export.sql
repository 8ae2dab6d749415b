SELECT * FROM paper_meta
WHERE len(list_filter(string_split(categories, ' '), lambda t: starts_with(t, 'cs.'))) > 0
