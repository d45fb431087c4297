WITH features AS {{current_features}},
tested AS (FROM {{rows_under_every_set}} WHERE age = 1)
SELECT feature_ts AS ts, venue, symbol, entry_id, rule_id, metric, op, value, prev_value, threshold
FROM {{breached_entries}}
