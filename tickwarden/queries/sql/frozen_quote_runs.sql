WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY venue, symbol ORDER BY ts, seq) - row_number() OVER (
               PARTITION BY venue, symbol, bid_price, bid_size, ask_price, ask_size ORDER BY ts, seq
           ) AS run
    FROM (SELECT DISTINCT * FROM raw_book_l1)
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, venue, symbol, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS quotes, bid_price, bid_size, ask_price, ask_size
FROM runs
GROUP BY venue, symbol, run, bid_price, bid_size, ask_price, ask_size
HAVING quotes >= 5 AND last_ts > first_ts + INTERVAL 5 SECOND
