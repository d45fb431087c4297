SELECT venue, symbol, date_trunc('minute', ts) AS minute_start,
       first(price ORDER BY ts, seq, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq, price) AS close_price,
       count(*) AS trades, sum(size) AS volume,
       sum(price::DOUBLE * size::DOUBLE) / sum(size)::DOUBLE AS vwap
FROM raw_trades
WHERE price > 0 AND size > 0
GROUP BY ALL
