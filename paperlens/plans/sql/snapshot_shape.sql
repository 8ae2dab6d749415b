SELECT count(*) AS n_rows, CAST(14 AS INTEGER) AS n_columns FROM paper_meta
