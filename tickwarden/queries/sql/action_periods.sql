WITH recommended AS (
    SELECT DISTINCT id, ts, venue, symbol, action_name
    FROM risk_events, unnest(actions) AS listed(action_name)
    WHERE action_name IS NOT NULL
),
marked AS (
    SELECT *, lag(ts) OVER (PARTITION BY venue, symbol, action_name ORDER BY ts)
              >= ts - INTERVAL 3 MINUTE AS goes_on
    FROM recommended
),
grouped AS (
    SELECT *, max(ts) FILTER (goes_on IS NOT true)
              OVER (PARTITION BY venue, symbol, action_name ORDER BY ts) AS period_start
    FROM marked
)
SELECT venue, symbol, action_name, period_start, max(ts) + INTERVAL 3 MINUTE AS period_end,
       count(*) AS alerts
FROM grouped
GROUP BY ALL
