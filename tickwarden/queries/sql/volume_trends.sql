WITH steps AS (
    SELECT venue, symbol, coalesce(side, 'unknown') AS side,
           time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS trades,
           coalesce(sum(size), 0) AS volume, coalesce(sum(price::DOUBLE * size::DOUBLE), 0) AS notional
    FROM raw_trades GROUP BY ALL
)
SELECT steps.*, steps.volume - earlier.volume AS volume_change
FROM steps
LEFT JOIN steps AS earlier
       ON (earlier.venue, earlier.symbol, earlier.side) = (steps.venue, steps.symbol, steps.side)
      AND earlier.bucket_start = steps.bucket_start - INTERVAL 5 MINUTE
