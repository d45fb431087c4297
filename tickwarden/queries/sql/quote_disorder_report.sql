WITH lags AS (
    SELECT DISTINCT seq, venue, symbol,
           max(epoch_us(ts)) OVER (PARTITION BY venue, symbol ORDER BY seq) - epoch_us(ts) AS micros
    FROM raw_book_l1
)
SELECT venue, symbol, count(*) AS quotes, count(*) FILTER (micros > 0) AS out_of_order,
       count(*) FILTER (micros > 180000000) AS over_3_minutes, max(micros) // 1000 AS max_lag_ms
FROM lags
GROUP BY ALL
