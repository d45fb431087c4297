WITH merged AS (
    SELECT 'quote' AS kind, * FROM raw_book_l1
    UNION ALL BY NAME
    SELECT 'trade' AS kind, * FROM raw_trades
)
SELECT venue, symbol,
       row_number() OVER (
           PARTITION BY venue, symbol
           ORDER BY ts, seq, kind, price NULLS FIRST, size NULLS FIRST, side NULLS FIRST
       ) AS tape_no,
       kind, seq, ts, price, size, side, bid_price, bid_size, ask_price, ask_size
FROM merged
