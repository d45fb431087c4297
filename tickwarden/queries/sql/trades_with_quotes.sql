SELECT * EXCLUDE (mid, spread_bps, age_micros), age_micros // 1000 AS quote_age_ms
FROM {{matched_trades}}
