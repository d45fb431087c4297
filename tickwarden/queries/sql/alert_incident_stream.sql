WITH marked AS (
    SELECT *, lag(ts) OVER (PARTITION BY venue, symbol ORDER BY ts) AS earlier,
           coalesce(ts > earlier + INTERVAL 5 MINUTE, true) AS opens
    FROM risk_events
),
grouped AS (
    SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY venue, symbol ORDER BY ts) AS first_ts FROM marked
)
SELECT venue, symbol, first_ts, max(ts) AS last_ts, count(*) AS alerts,
       count(DISTINCT rule_id) AS rule_count, bool_or(lower(severity) = 'critical') AS critical
FROM grouped
GROUP BY ALL
