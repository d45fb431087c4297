WITH stored AS (
    SELECT 'raw_trades' AS table_name, ts, [venue, symbol] AS market FROM raw_trades
    UNION ALL SELECT 'raw_book_l1', ts, [venue, symbol] FROM raw_book_l1
    UNION ALL SELECT 'features_1m', ts, [venue, symbol] FROM features_1m
    UNION ALL SELECT 'risk_events', ts, [venue, symbol] FROM risk_events
)
SELECT table_name, count(ts) AS row_count, count(DISTINCT market) AS markets,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM unnest(['raw_trades', 'raw_book_l1', 'features_1m', 'risk_events', 'risk_scores']) AS core(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
