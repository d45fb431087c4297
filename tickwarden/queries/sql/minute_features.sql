WITH quotes AS (FROM raw_book_l1)
SELECT * EXCLUDE (quote_ts) FROM {{closing_features}}
