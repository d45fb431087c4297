WITH quotes AS (FROM {{feed_records}} WHERE kind = 'quote' AND reason IS NULL),
features AS {{closing_features}}
SELECT * FROM {{current_rule_alerts}}
