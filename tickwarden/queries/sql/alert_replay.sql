WITH features AS {{current_features}}
SELECT * FROM {{current_rule_alerts}}
