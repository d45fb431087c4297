WITH alerts AS (
    FROM risk_events QUALIFY row_number() OVER (PARTITION BY ts, venue, symbol, rule_id ORDER BY id DESC) = 1
)
SELECT id, ts, venue, symbol, rule_id, severity,
       count(*) OVER (
           PARTITION BY rule_id, venue, symbol ORDER BY epoch_us(ts) RANGE 899999999 PRECEDING
       ) AS recent_alerts,
       if(lower(severity) = 'info', 'warn', 'critical') AS escalated_to
FROM alerts
QUALIFY recent_alerts >= 3
