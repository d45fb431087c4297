WITH features AS {{current_features}},
under_sets AS (
    SELECT id, ts, venue, symbol, rule_id AS logged_rule, version.*
    FROM risk_events LEFT JOIN {{rule_versions}} AS version ON ts >= saved_at AND ts < replaced_at
),
tested AS (
    FROM under_sets JOIN {{feature_pairs}} AS seen USING (venue, symbol)
    WHERE min_rows >= 1 AND feature_ts BETWEEN ts - lookback AND ts - INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feature_ts DESC) = 1
),
confirmed AS (
    SELECT id, min(entry_id) AS entry_id, min_by(value, entry_id) AS feature_value
    FROM {{breached_entries}} WHERE rule_id = logged_rule GROUP BY id
),
with_rule AS (
    SELECT id FROM under_sets JOIN risk_rules USING (set_id)
    WHERE rule_id = logged_rule
      AND coalesce(scope_venue, venue) = venue AND coalesce(scope_symbol, symbol) = symbol
)
SELECT id, ts, venue, symbol, logged_rule AS rule_id, set_id, feature_ts,
       CASE WHEN set_id IS NULL THEN 'no_rule_set'
            WHEN id NOT IN (FROM with_rule) THEN 'no_rule'
            WHEN feature_ts IS NULL THEN 'no_features'
            WHEN entry_id IS NULL THEN 'not_reproduced'
            ELSE 'confirmed' END AS verdict,
       entry_id, feature_value
FROM under_sets
LEFT JOIN (SELECT id, feature_ts FROM tested) USING (id)
LEFT JOIN confirmed USING (id)
