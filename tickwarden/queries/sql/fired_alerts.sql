-- Building block: the alerts of the caller's `tested` rows, walking each key's breaches in turn.
WITH RECURSIVE first_entries AS (
    FROM {{breached_entries}}
    QUALIFY row_number() OVER (PARTITION BY ts, venue, symbol, rule_id ORDER BY entry_id) = 1
),
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY rule_id, venue, symbol) AS timer,
           row_number() OVER (PARTITION BY rule_id, venue, symbol ORDER BY ts) AS n
    FROM first_entries
),
walk AS (
    SELECT timer, n, ts AS fired_at FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.timer, b.n, if(b.ts >= fired_at + cooloff, b.ts, fired_at)
    FROM walk JOIN numbered AS b ON b.timer = walk.timer AND b.n = walk.n + 1
)
SELECT ts, venue, symbol, rule_id, coalesce(severity, 'warn') AS severity, metric, value, threshold,
       format('{} | {}={} thr={} | {}:{}', coalesce(description, rule_id), metric,
              value::VARCHAR::DECIMAL(38, 6)::VARCHAR, threshold::VARCHAR::DECIMAL(38, 6)::VARCHAR,
              venue, symbol) AS message,
       coalesce(actions, []) AS actions, set_id, feature_ts
FROM numbered JOIN walk USING (timer, n)
WHERE ts = fired_at
