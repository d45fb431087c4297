WITH alerts AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
           count(DISTINCT symbol) OVER (PARTITION BY venue, bucket) AS alerting
    FROM risk_events
    QUALIFY alerting >= 3 AND 2 * alerting >= count(DISTINCT symbol) OVER (PARTITION BY venue)
),
storms AS (
    SELECT *, bucket - to_minutes(5 * dense_rank() OVER (PARTITION BY venue ORDER BY bucket)) AS storm
    FROM alerts
),
tallied AS (SELECT *, count(*) OVER (PARTITION BY venue, storm, rule_id) AS of_rule FROM storms)
SELECT venue, min(bucket) AS storm_start, max(bucket) + INTERVAL 5 MINUTE AS storm_end,
       count(*) AS alerts, count(DISTINCT symbol) AS markets,
       first(rule_id ORDER BY of_rule DESC, rule_id) AS top_rule
FROM tallied
GROUP BY venue, storm
