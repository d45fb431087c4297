-- Building block: the caller's `features`, tested when complete, under each rule set.
SELECT *, feature_ts + INTERVAL 1 MINUTE AS ts FROM {{feature_pairs}}, {{rule_versions}}
