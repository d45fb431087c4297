-- Building block: the snapshot at each `now` of the caller's `passes`.
WITH newest AS (
    SELECT now, venue, symbol,
           unnest(max({'quote_ts': ts, 'seq': seq, 'bid': bid_price, 'ask': ask_price,
                       'bid_size': bid_size, 'ask_size': ask_size}))
    FROM passes JOIN raw_book_l1 ON received_at <= now
    GROUP BY now, venue, symbol
)
SELECT now AS ts, venue, symbol,
       (ask - bid)::DOUBLE / (ask + bid)::DOUBLE * 20000 AS spread_bps,
       bid_size AS depth_10bps_bid,
       ask_size AS depth_10bps_ask,
       CASE WHEN bid_size + ask_size > 0
            THEN (bid_size - ask_size)::DOUBLE / (bid_size + ask_size)::DOUBLE
            WHEN bid_size + ask_size <= 0 THEN 0 END AS imbalance,
       (epoch_us(now) - epoch_us(quote_ts)) // 1000 AS freshness_ms
FROM newest
WHERE bid > 0 AND ask > 0
