SELECT seq, ts, venue, symbol, price, size, quantile_disc(price, 0.5) OVER bucket AS median_price,
       (price - median_price)::DOUBLE / median_price::DOUBLE * 10000 AS deviation_bps
FROM raw_trades
WHERE price > 0
WINDOW bucket AS (PARTITION BY venue, symbol, time_bucket(INTERVAL 5 MINUTE, ts))
QUALIFY count(*) OVER bucket >= 5 AND abs(price - median_price) * 50 > median_price
