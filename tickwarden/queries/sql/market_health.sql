SELECT venue, symbol, date_trunc('hour', ts) AS hour_start, count(*) AS feature_rows,
       avg(spread_bps) AS avg_spread_bps, max(spread_bps) AS max_spread_bps,
       quantile_cont(spread_bps, 0.5) AS median_spread_bps,
       quantile_cont(spread_bps, 0.95) AS p95_spread_bps,
       avg(imbalance) AS avg_imbalance,
       avg(depth_10bps_bid::DOUBLE) AS avg_bid_depth, avg(depth_10bps_ask::DOUBLE) AS avg_ask_depth,
       max(freshness_ms) AS max_freshness_ms
FROM {{current_features}}
GROUP BY ALL
