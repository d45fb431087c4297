WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ts, venue, symbol, spread_bps, row_number() OVER market AS n,
           pow(0.5, (epoch_us(ts) - lag(epoch_us(ts)) OVER market) / 300e6) AS weight
    FROM {{current_features}}
    WHERE spread_bps IS NOT NULL
    WINDOW market AS (PARTITION BY venue, symbol ORDER BY ts)
),
walk AS (
    SELECT *, spread_bps AS smoothed_bps, spread_bps > 25 AS stressed FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.*, r.weight * smoothed_bps + (1 - r.weight) * r.spread_bps AS level,
           level > 25 OR (stressed AND level >= 20)
    FROM walk JOIN numbered AS r ON r.venue = walk.venue AND r.symbol = walk.symbol AND r.n = walk.n + 1
)
SELECT * EXCLUDE (n, weight) FROM walk
