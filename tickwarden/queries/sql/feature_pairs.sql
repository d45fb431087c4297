-- Building block: each row of the caller's `features` with its market's neighbouring rows.
WITH named AS (
    SELECT ts AS feature_ts, venue, symbol,
           MAP {'spread_bps': spread_bps, 'depth_10bps_bid': depth_10bps_bid::VARCHAR::DOUBLE,
                'depth_10bps_ask': depth_10bps_ask::VARCHAR::DOUBLE, 'imbalance': imbalance,
                'freshness_ms': freshness_ms::DOUBLE} AS metrics
    FROM features
)
SELECT *, lag(feature_ts) OVER market AS previous_ts, lag(metrics) OVER market AS previous_metrics,
       lead(feature_ts) OVER market AS next_ts
FROM named
WINDOW market AS (PARTITION BY venue, symbol ORDER BY feature_ts)
