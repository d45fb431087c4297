WITH latest AS (
    SELECT *, if(venue = 'alder', left(symbol, -3), symbol) AS asset
    FROM raw_book_l1
    WHERE venue = 'birch' OR venue = 'alder' AND ends_with(symbol, 'usd')
    QUALIFY row_number() OVER (PARTITION BY venue, symbol, ts ORDER BY seq DESC) = 1
),
moments AS (SELECT DISTINCT asset, ts FROM latest),
live AS (
    SELECT asked.asset, asked.ts, bid_price, bid_size, ask_price, ask_size,
           max(bid_price) OVER moment AS best_bid, min(ask_price) OVER moment AS best_ask
    FROM (SELECT *, unnest(['alder', 'birch']) AS venue FROM moments) AS asked
    ASOF JOIN latest AS q ON asked.asset = q.asset AND asked.venue = q.venue AND asked.ts >= q.ts
    WHERE q.ts >= asked.ts - INTERVAL 5 SECOND AND bid_price > 0 AND bid_price <= ask_price
    WINDOW moment AS (PARTITION BY asked.asset, asked.ts)
)
SELECT asset, ts, count(best_bid)::INT AS live_venues,
       max(best_bid) AS best_bid,
       sum(if(bid_price = best_bid AND bid_size > 0, bid_size, 0)) FILTER (best_bid > 0) AS bid_size,
       max(best_ask) AS best_ask,
       sum(if(ask_price = best_ask AND ask_size > 0, ask_size, 0)) FILTER (best_ask > 0) AS ask_size,
       coalesce(bool_or(best_bid > best_ask), false) AS crossed
FROM moments LEFT JOIN live USING (asset, ts)
GROUP BY asset, ts
