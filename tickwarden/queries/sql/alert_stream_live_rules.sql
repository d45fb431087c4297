WITH features AS {{advancing_features}},
tested AS (FROM {{rows_under_every_set}} WHERE ts >= saved_at AND ts < replaced_at)
SELECT * EXCLUDE (feature_ts) FROM {{fired_alerts}}
