-- Building block: quotes with two positive prices, their mid and their spread.
SELECT *,
       (bid_price + ask_price)::DOUBLE / 2 AS mid,
       (ask_price - bid_price)::DOUBLE / mid * 10000 AS spread_bps
FROM raw_book_l1
WHERE bid_price > 0 AND ask_price > 0
