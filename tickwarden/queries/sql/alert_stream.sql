WITH features AS {{advancing_features}}
SELECT * FROM {{current_rule_alerts}}
