WITH flows AS (
    SELECT venue, symbol, date_trunc('minute', ts) AS minute_start,
           sum(CASE WHEN side IN ('buy', 'b') THEN size WHEN side IN ('sell', 'a') THEN -size END) AS net
    FROM raw_trades WHERE size > 0 GROUP BY ALL
),
points AS (
    SELECT venue, symbol, coalesce(net, 0)::DOUBLE AS x, 10000 * log_return AS y
    FROM {{minute_mids}} LEFT JOIN flows USING (venue, symbol, minute_start)
    WHERE log_return IS NOT NULL
)
SELECT venue, symbol, count(*) AS observations, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY venue, symbol
HAVING count(*) >= 10 AND min(x) < max(x)
