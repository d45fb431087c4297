WITH arrivals AS (SELECT *, max(epoch_us(received_at)) OVER () AS now FROM {{raw_rows}})
SELECT venue, symbol,
       max(ts) FILTER (NOT is_trade) AS last_quote_ts,
       max(ts) FILTER (is_trade) AS last_trade_ts,
       (now - epoch_us(last_quote_ts)) // 1000 AS quote_age_ms,
       (now - epoch_us(last_trade_ts)) // 1000 AS trade_age_ms,
       coalesce(quote_age_ms > 5000, true) AS stale
FROM arrivals
GROUP BY venue, symbol, now
