WITH stored_and_new AS (
    SELECT 'raw_trades' AS table_name, ts, venue, symbol, size, false AS added FROM raw_trades
    UNION ALL
    SELECT 'raw_book_l1', ts, venue, symbol, bid_size, false FROM raw_book_l1
    UNION ALL
    SELECT if(kind = 'trade', 'raw_trades', 'raw_book_l1'), ts, venue, symbol,
           coalesce(size, bid_size), true
    FROM {{feed_records}} WHERE reason IS NULL
)
SELECT table_name, (ts AT TIME ZONE 'UTC')::DATE AS utc_date, venue, symbol,
       count(*) AS row_count, count(*) FILTER (added) AS added_rows,
       max(ts) AS last_ts, sum(size) AS size_sum
FROM stored_and_new
GROUP BY ALL
