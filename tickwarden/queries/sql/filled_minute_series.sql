WITH stored AS (
    SELECT * EXCLUDE (id) RENAME (ts AS source_ts)
    FROM {{current_features}} WHERE ts = date_trunc('minute', ts)
),
minutes AS (
    SELECT venue, symbol, unnest(generate_series(min(source_ts), max(source_ts), INTERVAL 1 MINUTE)) AS ts
    FROM stored GROUP BY venue, symbol
)
SELECT ts, minutes.venue, minutes.symbol, stored.* EXCLUDE (venue, symbol)
FROM minutes
LEFT JOIN stored ON stored.venue = minutes.venue AND stored.symbol = minutes.symbol
                AND epoch_us(source_ts) BETWEEN epoch_us(ts) - 300000000 AND epoch_us(ts)
QUALIFY row_number() OVER (PARTITION BY ts, minutes.venue, minutes.symbol ORDER BY source_ts DESC) = 1
