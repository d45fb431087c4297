WITH arrivals AS (SELECT *, date_trunc('minute', received_at) AS minute_start FROM {{raw_rows}}),
minutes AS (
    SELECT venue, symbol, unnest(generate_series(
        min(minute_start), (SELECT max(minute_start) FROM arrivals), INTERVAL 1 MINUTE
    )) AS minute_start
    FROM arrivals GROUP BY venue, symbol
)
SELECT venue, symbol, minute_start, count(*) FILTER (is_trade) AS trades,
       count(*) FILTER (NOT is_trade) AS quotes, count(is_trade) = 0 AS silent
FROM minutes LEFT JOIN arrivals USING (venue, symbol, minute_start)
GROUP BY ALL
