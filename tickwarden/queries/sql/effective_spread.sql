SELECT venue, symbol, date_trunc('hour', ts) AS hour_start, count(*) AS trades, sum(size) AS volume,
       weighted_avg(if(side IN ('buy', 'b'), 1, -1) * (2 * price - bid_price - ask_price)::DOUBLE
                    / mid * 10000, size::DOUBLE) AS effective_bps,
       weighted_avg(spread_bps, size::DOUBLE) AS quoted_bps
FROM {{matched_trades}}
WHERE price > 0 AND size > 0 AND side IN ('buy', 'b', 'sell', 'a') AND age_micros <= 5000000
GROUP BY venue, symbol, hour_start
