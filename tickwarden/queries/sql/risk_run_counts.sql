WITH passes AS {{engine_passes}},
checked AS (
    SELECT passes.ts, count(DISTINCT (venue, symbol)) AS markets
    FROM passes
    JOIN features_1m AS seen ON seen.ts BETWEEN passes.ts - lookback AND passes.ts - INTERVAL 1 MINUTE
    WHERE has_rules AND min_rows >= 1
    GROUP BY passes.ts
),
fired AS (SELECT ts, count(*) AS alerts FROM {{risk_engine_loop}} GROUP BY ts)
SELECT ts, set_id, NOT coalesce(has_rules, false) AS skipped,
       coalesce(markets, 0) AS markets_checked, coalesce(alerts, 0) AS alerts_fired
FROM passes LEFT JOIN checked USING (ts) LEFT JOIN fired USING (ts)
