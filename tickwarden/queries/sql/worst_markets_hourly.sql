WITH hours AS (
    SELECT venue, symbol, date_trunc('hour', ts) AS hour_start, count(*) AS feature_rows,
           count(*) FILTER (spread_bps > 25 OR depth_10bps_bid < 5 OR depth_10bps_ask < 5
                            OR abs(imbalance) > 0.7 OR freshness_ms > 5000) AS unhealthy_rows
    FROM {{current_features}} GROUP BY ALL
)
SELECT venue, hour_start,
       row_number() OVER (PARTITION BY venue, hour_start ORDER BY unhealthy_rows DESC, symbol)::INT AS place,
       symbol, unhealthy_rows, feature_rows
FROM hours
WHERE unhealthy_rows > 0
QUALIFY place <= 5
