WITH quoted AS (
    SELECT venue, symbol, date_trunc('minute', ts) AS ts, count(DISTINCT seq) AS quotes
    FROM raw_book_l1 GROUP BY ALL
),
missing AS (
    SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY venue, symbol ORDER BY ts)) AS run
    FROM quoted ANTI JOIN features_1m USING (ts, venue, symbol)
    WHERE ts < (SELECT date_trunc('minute', max(received_at)) FROM raw_book_l1)
)
SELECT venue, symbol, min(ts) AS first_minute, max(ts) AS last_minute,
       count(*) AS minute_count, sum(quotes)::BIGINT AS quotes
FROM missing
GROUP BY venue, symbol, run
