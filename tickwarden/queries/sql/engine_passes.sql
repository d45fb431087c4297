-- Building block: a pass every thirty seconds over the feature history, with the set in force.
WITH ticks AS (
    SELECT min(ts) AS history_start, unnest(generate_series(
        date_trunc('minute', min(ts)), max(ts) + INTERVAL 1 MINUTE, INTERVAL 30 SECOND
    )) AS tick
    FROM features_1m
)
SELECT tick AS ts, version.*
FROM ticks LEFT JOIN {{rule_versions}} AS version ON tick >= saved_at AND tick < replaced_at
WHERE tick >= history_start
