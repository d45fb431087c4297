WITH quotes AS (
    FROM raw_book_l1 WHERE ts < (SELECT date_trunc('minute', max(received_at)) FROM raw_book_l1)
),
fresh AS (SELECT * EXCLUDE (quote_ts) FROM {{closing_features}}),
stored AS {{current_features}}
SELECT fresh.*, if(stored.id IS NULL, 'inserted', 'replaced') AS outcome
FROM fresh LEFT JOIN stored USING (ts, venue, symbol)
UNION ALL
SELECT * EXCLUDE (id), 'kept' FROM stored ANTI JOIN fresh USING (ts, venue, symbol)
