-- Building block: minute features of the caller's `quotes`. Ratios divide whole numbers of
-- ten-billionths, so that one which equals a threshold does so in doubles too.
SELECT date_trunc('minute', q.ts) AS ts, venue, symbol,
       CASE WHEN bid_price > 0 AND ask_price > 0
            THEN ((ask_price - bid_price)::DECIMAL(38, 10) * 10000000000)::HUGEINT * 20000
                 / ((ask_price + bid_price)::DECIMAL(38, 10) * 10000000000)::HUGEINT
       END AS spread_bps,
       bid_size AS depth_10bps_bid,
       ask_size AS depth_10bps_ask,
       CASE WHEN bid_size + ask_size > 0
            THEN ((bid_size - ask_size)::DECIMAL(38, 10) * 10000000000)::HUGEINT
                 / ((bid_size + ask_size)::DECIMAL(38, 10) * 10000000000)::HUGEINT
       END AS imbalance,
       (epoch_us(date_trunc('minute', q.ts)) + 60000000 - epoch_us(q.ts) + 500) // 1000 AS freshness_ms,
       q.ts AS quote_ts
FROM quotes AS q
QUALIFY row_number() OVER (
    PARTITION BY venue, symbol, date_trunc('minute', q.ts) ORDER BY q.ts DESC, seq DESC
) = 1
