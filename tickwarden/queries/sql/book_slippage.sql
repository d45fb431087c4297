WITH ladders AS (
    SELECT seq, if(is_bid, 'sell', 'buy') AS side, px, sz,
           sum(sz) OVER (PARTITION BY seq, is_bid ORDER BY if(is_bid, -px, px), place) - sz AS ahead
    FROM {{book_levels}}
    WHERE px > 0 AND sz > 0
),
market_orders AS (
    SELECT seq, ts, symbol, sides.side, order_size
    FROM {{feed_records}}, unnest(['buy', 'sell']) AS sides(side), unnest([5, 50, 500]) AS sizes(order_size)
    WHERE venue = 'birch' AND kind = 'quote' AND reason IS NULL
),
fills AS (
    SELECT o.*, px, least(sz, order_size - ahead) AS taken
    FROM market_orders AS o
    LEFT JOIN ladders AS l ON l.seq = o.seq AND l.side = o.side AND ahead < order_size
)
SELECT seq, side, order_size, ts, symbol,
       coalesce(sum(taken), 0)::DECIMAL(28, 10) AS filled,
       sum(taken::DOUBLE * px::DOUBLE) / sum(taken)::DOUBLE AS avg_price,
       if(side = 'buy', max(px), min(px)) AS worst_price
FROM fills
GROUP BY seq, side, order_size, ts, symbol
