WITH pauses AS (
    SELECT venue, symbol, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY venue, symbol ORDER BY received_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at) AS micros
    FROM raw_book_l1
)
SELECT * EXCLUDE (micros), micros // 1000 AS silent_ms FROM pauses WHERE micros > 5000000
