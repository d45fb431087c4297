WITH features AS {{current_features}},
old_alerts AS (WITH tested AS (FROM {{rows_under_every_set}} WHERE age = 2) FROM {{fired_alerts}}),
new_alerts AS (WITH tested AS (FROM {{rows_under_every_set}} WHERE age = 1) FROM {{fired_alerts}})
SELECT rule_id, venue, symbol,
       count(old_alerts.set_id + new_alerts.set_id) AS in_both,
       count(*) - count(new_alerts.set_id) AS only_old,
       count(*) - count(old_alerts.set_id) AS only_new
FROM old_alerts FULL JOIN new_alerts USING (ts, venue, symbol, rule_id)
GROUP BY ALL
