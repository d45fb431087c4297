WITH judged AS (
    SELECT DISTINCT seq, ts, venue, symbol, date_trunc('minute', ts) AS minute_start,
           received_at >= minute_start + INTERVAL 4 MINUTE AS late
    FROM raw_book_l1
)
SELECT venue, symbol, minute_start, count(*) AS quotes, count(*) FILTER (late) AS late_quotes,
       CASE WHEN bool_and(late) THEN 'missing'
            WHEN last(late ORDER BY ts, seq) THEN 'outdated' ELSE 'none' END AS effect
FROM judged
GROUP BY venue, symbol, minute_start
HAVING bool_or(late)
