WITH readings AS (
    SELECT ts, venue, symbol, unnest([
        {'metric': 'spread_bps', 'value': spread_bps, 'breached': spread_bps > 25},
        {'metric': 'depth_10bps_bid', 'value': depth_10bps_bid::DOUBLE, 'breached': depth_10bps_bid < 5},
        {'metric': 'depth_10bps_ask', 'value': depth_10bps_ask::DOUBLE, 'breached': depth_10bps_ask < 5},
        {'metric': 'imbalance', 'value': abs(imbalance), 'breached': abs(imbalance) > 0.7},
        {'metric': 'freshness_ms', 'value': freshness_ms::DOUBLE, 'breached': freshness_ms > 5000}
    ], recursive := true)
    FROM {{current_features}}
),
marked AS (
    SELECT *, lag(breached) OVER series AND lag(ts) OVER series >= ts - INTERVAL 1 MINUTE AS goes_on
    FROM readings
    WINDOW series AS (PARTITION BY venue, symbol, metric ORDER BY ts)
),
grouped AS (
    SELECT *, max(ts) FILTER (goes_on IS NOT true)
              OVER (PARTITION BY venue, symbol, metric ORDER BY ts) AS first_ts
    FROM marked WHERE breached
)
SELECT venue, symbol, metric, first_ts, max(ts) AS last_ts, count(*) AS feature_rows,
       if(metric LIKE 'depth%', min(value), max(value)) AS worst_value
FROM grouped
GROUP BY venue, symbol, metric, first_ts
