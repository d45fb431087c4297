WITH history AS (
    SELECT 'quote' AS kind, ts, venue, symbol FROM raw_book_l1
    UNION ALL BY NAME SELECT 'trade' AS kind, ts, venue, symbol, size FROM raw_trades
    UNION ALL BY NAME SELECT 'alert' AS kind, ts, venue, symbol, severity FROM risk_events
    UNION ALL BY NAME SELECT 'feature' AS kind, * FROM {{current_features}}
)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS utc_date, venue, symbol,
       count(*) FILTER (kind = 'quote') AS quotes,
       count(*) FILTER (kind = 'trade') AS trades,
       coalesce(sum(size), 0) AS volume,
       count(*) FILTER (kind = 'alert') AS alerts,
       count(*) FILTER (lower(severity) = 'critical') AS critical_alerts,
       count(*) FILTER (kind = 'feature') AS feature_rows,
       count(*) FILTER (freshness_ms <= 5000) AS fresh_rows,
       avg(spread_bps) AS avg_spread_bps
FROM history
GROUP BY ALL
