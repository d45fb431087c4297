WITH levels AS (
    SELECT seq, ts, symbol, is_bid, sz,
           if(is_bid, px * 2000 >= (bid_price + ask_price) * 999,
                      px * 2000 <= (bid_price + ask_price) * 1001) AS near
    FROM {{feed_records}} AS books JOIN {{book_levels}} AS listed USING (seq)
    WHERE reason IS NULL AND bid_price > 0 AND ask_price > 0
)
SELECT seq, ts, symbol,
       coalesce(sum(sz) FILTER (near AND is_bid), 0) AS bid_depth,
       coalesce(sum(sz) FILTER (near AND NOT is_bid), 0) AS ask_depth,
       count(*) FILTER (near AND is_bid)::INT AS bid_levels,
       count(*) FILTER (near AND NOT is_bid)::INT AS ask_levels
FROM levels
GROUP BY seq, ts, symbol
