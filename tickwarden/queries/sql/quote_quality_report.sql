SELECT venue, symbol, date_trunc('hour', ts) AS hour_start,
       count(DISTINCT seq) AS quotes,
       count(*) - count(DISTINCT seq) AS repeated_rows,
       count(DISTINCT seq) FILTER (bid_price IS NULL OR ask_price IS NULL) AS missing_price,
       count(DISTINCT seq) FILTER (bid_price <= 0 OR ask_price <= 0) AS bad_price,
       count(DISTINCT seq) FILTER (ask_price > 0 AND bid_price > ask_price) AS crossed_books,
       count(DISTINCT seq) FILTER (ask_price > 0 AND bid_price = ask_price) AS locked_books,
       count(DISTINCT seq) FILTER (bid_size IS NULL OR ask_size IS NULL) AS missing_size,
       count(DISTINCT seq) FILTER (bid_size <= 0 OR ask_size <= 0) AS bad_size,
       count(DISTINCT seq) FILTER (
           bid_price > 0 AND ask_price > bid_price AND bid_size > 0 AND ask_size > 0
       ) AS clean
FROM raw_book_l1
GROUP BY ALL
