WITH offered AS (
    SELECT *, 0 AS job FROM risk_events
    UNION ALL BY NAME SELECT *, 1 AS job FROM {{risk_engine_loop}}
    UNION ALL BY NAME SELECT *, 2 AS job FROM {{alert_stream_live_rules}}
),
logged AS MATERIALIZED (
    FROM offered QUALIFY job = min(job) OVER (PARTITION BY ts, venue, symbol, rule_id)
)
SELECT venue, symbol, rule_id, severity, count(*) AS alerts,
       count(*) FILTER (job = 1) AS cycle_alerts, count(*) FILTER (job = 2) AS stream_alerts,
       count(*) FILTER (ts > (SELECT max(ts) FROM logged) - INTERVAL 1 HOUR) AS alerts_last_hour,
       min(ts) AS first_ts, max(ts) AS last_ts,
       last(value ORDER BY ts, id) AS latest_value, last(message ORDER BY ts, id) AS latest_message
FROM logged
GROUP BY venue, symbol, rule_id, severity
