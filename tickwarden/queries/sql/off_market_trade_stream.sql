WITH trades AS (
    SELECT *, row_number() OVER () AS trade_no
    FROM raw_trades WHERE price > 0 AND received_at <= ts + INTERVAL 3 MINUTE
)
SELECT t.seq, t.ts, t.venue, t.symbol, price, size, min(bid_price) AS low_bid, max(ask_price) AS high_ask
FROM trades AS t
JOIN {{valid_quotes}} AS q
  ON q.venue = t.venue AND q.symbol = t.symbol
 AND epoch_us(q.ts) BETWEEN epoch_us(t.ts) - 5000000 AND epoch_us(t.ts)
WHERE q.received_at <= q.ts + INTERVAL 3 MINUTE
GROUP BY trade_no, t.seq, t.ts, t.venue, t.symbol, price, size
HAVING price * 1000 < low_bid * 999 OR price * 1000 > high_ask * 1001
