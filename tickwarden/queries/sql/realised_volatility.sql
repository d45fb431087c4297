WITH peaks AS (
    SELECT *, date_trunc('hour', minute_start) AS hour_start,
           max(mid) OVER (PARTITION BY venue, symbol, hour_start ORDER BY minute_start) AS peak
    FROM {{minute_mids}}
)
SELECT venue, symbol, hour_start, count(log_return) AS return_count,
       10000 * sqrt(sum(log_return * log_return)) AS volatility_bps,
       max((peak - mid) / peak * 10000) AS max_drawdown_bps
FROM peaks
GROUP BY ALL
