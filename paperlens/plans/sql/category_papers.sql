SELECT * FROM paper_meta WHERE list_contains(string_split(categories, ' '), 'cs.DB')
