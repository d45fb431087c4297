SELECT date_trunc('hour', received_at) AS hour_start, venue, symbol, count(*) AS quotes,
       sum(count(*)) OVER (PARTITION BY hour_start)::BIGINT AS hour_quotes
FROM raw_book_l1
GROUP BY hour_start, venue, symbol
QUALIFY quotes * 50 >= hour_quotes
