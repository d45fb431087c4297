SELECT features.* EXCLUDE (id),
       row_number() OVER (PARTITION BY venue, symbol ORDER BY ts DESC)::INT AS place
FROM {{current_features}} AS features, {{rule_versions}}
WHERE age = 1 AND ts >= (SELECT max(ts) FROM features_1m) + INTERVAL 1 MINUTE - lookback
QUALIFY place <= min_rows
