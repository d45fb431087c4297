-- Building block: the rule sets with their defaults, age (1 is the newest) and period in force.
SELECT set_id, saved_at,
       lead(saved_at, 1, 'infinity') OVER (ORDER BY saved_at, set_id) AS replaced_at,
       row_number() OVER (ORDER BY set_id DESC) AS age,
       to_minutes(coalesce(lookback_minutes, 5)) AS lookback,
       coalesce(min_rows, 2) AS min_rows,
       to_minutes(coalesce(cooloff_minutes, 3)) AS cooloff,
       set_id IN (SELECT set_id FROM risk_rules) AS has_rules
FROM rule_sets
