-- Building block: the alerts of the caller's `features` under the newest rule set.
WITH tested AS (FROM {{rows_under_every_set}} WHERE age = 1)
SELECT * EXCLUDE (set_id, feature_ts) FROM {{fired_alerts}}
