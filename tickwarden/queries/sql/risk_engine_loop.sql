WITH features AS {{current_features}},
tested AS (
    FROM {{engine_passes}} AS passes
    JOIN {{feature_pairs}} AS seen ON feature_ts BETWEEN ts - lookback AND ts - INTERVAL 1 MINUTE
    WHERE min_rows >= 1
    QUALIFY row_number() OVER (PARTITION BY ts, venue, symbol ORDER BY feature_ts DESC) = 1
)
SELECT * FROM {{fired_alerts}}
