SELECT venue, symbol, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS trades,
       coalesce(sum(size) FILTER (side IN ('buy', 'b')), 0) AS buy_volume,
       coalesce(sum(size) FILTER (side IN ('sell', 'a')), 0) AS sell_volume,
       (buy_volume - sell_volume)::DOUBLE / (buy_volume + sell_volume)::DOUBLE AS flow_imbalance
FROM raw_trades, range(5) AS windows(back)
WHERE size > 0 AND received_at <= ts + INTERVAL 3 MINUTE AND side IN ('buy', 'b', 'sell', 'a')
GROUP BY venue, symbol, window_start
