WITH standing AS (
    SELECT *, epoch_us(ts) AS since,
           least(lead(epoch_us(ts)) OVER (PARTITION BY venue, symbol ORDER BY ts, seq),
                 since + 5000000) AS until
    FROM (SELECT DISTINCT * FROM raw_book_l1)
),
parts AS (
    SELECT venue, symbol, date_trunc('minute', ts) + to_minutes(ahead) AS minute_start,
           least(until, epoch_us(minute_start) + 60000000)
               - greatest(since, epoch_us(minute_start)) AS micros,
           (ask_price - bid_price)::DOUBLE / (ask_price + bid_price)::DOUBLE * 20000 AS spread
    FROM standing, range(2) AS minutes(ahead)
    WHERE bid_price > 0 AND ask_price > 0
)
SELECT venue, symbol, minute_start, sum(micros) / 1e6 AS covered_seconds,
       sum(spread * micros) / sum(micros) AS mean_spread_bps, max(spread) AS max_spread_bps
FROM parts
WHERE micros > 0
GROUP BY ALL
