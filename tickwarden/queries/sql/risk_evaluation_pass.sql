WITH features AS {{current_features}},
tested AS (
    FROM {{feature_pairs}}, {{rule_versions}}, (SELECT max(ts) + INTERVAL 1 MINUTE AS ts FROM features_1m)
    WHERE age = 1 AND next_ts IS NULL AND feature_ts >= ts - lookback AND min_rows >= 1
)
SELECT fired.* EXCLUDE (set_id, feature_ts)
FROM {{fired_alerts}} AS fired JOIN {{rule_versions}} AS version USING (set_id)
WHERE NOT EXISTS (
    FROM risk_events AS logged
    WHERE (logged.rule_id, logged.venue, logged.symbol) = (fired.rule_id, fired.venue, fired.symbol)
      AND logged.ts > fired.ts - cooloff
)
