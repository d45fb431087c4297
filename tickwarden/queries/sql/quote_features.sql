SELECT DISTINCT seq, ts, venue, symbol, mid AS mid_price, spread_bps,
       bid_size AS depth_10bps_bid,
       ask_size AS depth_10bps_ask,
       CASE WHEN bid_size + ask_size > 0
            THEN (bid_size - ask_size)::DOUBLE / (bid_size + ask_size)::DOUBLE END AS imbalance,
       (epoch_us(received_at) - epoch_us(ts)) // 1000 AS freshness_ms
FROM {{valid_quotes}}
