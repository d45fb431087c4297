-- Building block: trades and quotes as one table.
SELECT venue, symbol, ts, received_at, true AS is_trade FROM raw_trades
UNION ALL
SELECT venue, symbol, ts, received_at, false FROM raw_book_l1
