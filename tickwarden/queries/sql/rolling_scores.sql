-- Building block: the risk scores of the caller's `features`.
WITH paired AS (
    SELECT *, nullif(lag(spread_bps) OVER (PARTITION BY venue, symbol ORDER BY ts), 0) AS previous
    FROM features
),
scored AS (
    SELECT ts, venue, symbol,
           (100 * count(*) FILTER (spread_bps > 25 OR depth_10bps_bid < 5 OR depth_10bps_ask < 5)
                OVER recent // count(*) OVER recent)::INT AS liq_score,
           (100 * count(*) FILTER (abs((spread_bps - previous) / previous) * 100 > 50)
                OVER recent // count(*) OVER recent)::INT AS vol_score,
           (100 * count(*) FILTER (freshness_ms > 5000)
                OVER recent // count(*) OVER recent)::INT AS infra_score
    FROM paired
    WINDOW recent AS (PARTITION BY venue, symbol ORDER BY epoch_us(ts) RANGE 899999999 PRECEDING)
)
SELECT *, (liq_score + vol_score + infra_score) // 3 AS composite FROM scored
