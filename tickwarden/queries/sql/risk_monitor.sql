SELECT venue, symbol, rule_id, severity, count(*) AS alerts,
       count(*) FILTER (ts > (SELECT max(ts) FROM risk_events) - INTERVAL 1 HOUR) AS alerts_last_hour,
       min(ts) AS first_ts, max(ts) AS last_ts,
       last(value ORDER BY ts, id) AS latest_value, last(message ORDER BY ts, id) AS latest_message
FROM risk_events
GROUP BY venue, symbol, rule_id, severity
