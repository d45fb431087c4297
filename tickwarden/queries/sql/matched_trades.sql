-- Building block: each trade with the last valid quote at or before it.
WITH standing AS (
    FROM {{valid_quotes}} QUALIFY row_number() OVER (PARTITION BY venue, symbol, ts ORDER BY seq DESC) = 1
)
SELECT t.* EXCLUDE (received_at), q.seq AS quote_seq, bid_price, ask_price, mid, spread_bps,
       epoch_us(t.ts) - epoch_us(q.ts) AS age_micros
FROM raw_trades AS t
ASOF LEFT JOIN standing AS q ON q.venue = t.venue AND q.symbol = t.symbol AND t.ts >= q.ts
