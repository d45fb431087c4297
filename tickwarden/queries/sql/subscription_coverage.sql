WITH wanted AS (SELECT venue, symbol, count(*) AS lists FROM {{listed_markets}} GROUP BY ALL),
quoted AS (
    SELECT venue, upper(symbol) AS symbol, count(*) AS seen, max(ts) AS last_ts
    FROM raw_book_l1 GROUP BY ALL
)
SELECT venue, symbol, coalesce(lists, 0) AS subscription_count, coalesce(seen, 0) AS quotes, last_ts,
       CASE WHEN lists IS NULL THEN 'unlisted' WHEN seen IS NULL THEN 'silent' ELSE 'covered' END AS status
FROM wanted FULL JOIN quoted USING (venue, symbol)
