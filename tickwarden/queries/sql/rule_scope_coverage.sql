WITH features AS {{current_features}}
SELECT entry_id, rule_id,
       count(DISTINCT (venue, symbol)) FILTER (venue IS NOT NULL) AS markets,
       count(feature_ts) AS feature_rows,
       count(metrics[metric]) AS testable_rows
FROM risk_rules
LEFT JOIN {{feature_pairs}} AS reached
       ON coalesce(scope_venue, venue) = venue AND coalesce(scope_symbol, symbol) = symbol
WHERE set_id = (SELECT max(set_id) FROM rule_sets)
GROUP BY ALL
