SELECT venue, symbol, seq, ts, bid_price, bid_size, ask_price, ask_size,
       coalesce(bid_price > 0 AND ask_price > 0, false) AS valid
FROM raw_book_l1
QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY ts DESC, seq DESC) = 1
