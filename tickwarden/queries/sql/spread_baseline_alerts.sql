SELECT ts, venue, symbol, spread_bps,
       count(*) OVER baseline AS baseline_rows,
       avg(spread_bps) OVER baseline AS baseline_mean,
       stddev_samp(spread_bps) OVER baseline AS baseline_sd,
       (spread_bps - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM {{current_features}}
WHERE spread_bps IS NOT NULL
WINDOW baseline AS (
    PARTITION BY venue, symbol ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_rows >= 20 AND min(spread_bps) OVER baseline < max(spread_bps) OVER baseline AND z_score > 3
