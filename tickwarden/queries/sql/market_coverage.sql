SELECT venue, symbol, count(*) AS quotes, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT date_trunc('minute', ts)) AS active_minutes,
       date_diff('minute', first_ts, last_ts) + 1 AS span_minutes,
       active_minutes / span_minutes AS coverage
FROM raw_book_l1
GROUP BY venue, symbol
