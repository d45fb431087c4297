WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY rule_id, venue, symbol) AS timer,
           row_number() OVER (PARTITION BY rule_id, venue, symbol ORDER BY ts, id) AS n
    FROM risk_events
),
walk AS (
    SELECT timer, n, {'id': id, 'ts': ts} AS last_kept FROM numbered WHERE n = 1
    UNION ALL
    SELECT a.timer, a.n, if(a.ts >= last_kept.ts + INTERVAL 3 MINUTE, {'id': a.id, 'ts': a.ts}, last_kept)
    FROM walk JOIN numbered AS a ON a.timer = walk.timer AND a.n = walk.n + 1
)
SELECT id, ts, venue, symbol, rule_id, last_kept.id = id AS kept, nullif(last_kept.id, id) AS suppressed_by
FROM numbered JOIN walk USING (timer, n)
