WITH quotes AS (FROM raw_book_l1 WHERE received_at < date_trunc('minute', ts) + INTERVAL 4 MINUTE)
SELECT * EXCLUDE (quote_ts) FROM {{closing_features}}
