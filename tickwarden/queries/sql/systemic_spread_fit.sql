WITH centred AS (
    SELECT ts, venue, symbol, ln(spread_bps) - avg(ln(spread_bps)) OVER (PARTITION BY venue, symbol) AS y
    FROM {{current_features}}
    WHERE spread_bps > 0 AND ts = date_trunc('minute', ts)
),
points AS (
    SELECT *, avg(y) OVER (
        PARTITION BY venue, ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS x
    FROM centred
    QUALIFY x IS NOT NULL
)
SELECT venue, symbol, count(*) AS observations, regr_slope(y, x) AS beta, regr_r2(y, x) AS r_squared
FROM points
GROUP BY venue, symbol
HAVING count(*) >= 30 AND var_pop(x) > 1e-12 AND var_pop(y) > 1e-12
