-- The count of alerts changes only where a threshold passes a spread, so only those are tried.
WITH settings AS (
    SELECT greatest(ceil(spread_bps), 0)::BIGINT AS threshold_bps, 3 AS cooloff_minutes FROM features_1m
    UNION SELECT 0, 3
),
budgets AS (SELECT venue, symbol, count(*) // 50 AS budget FROM {{current_features}} GROUP BY ALL),
tried AS (
    SELECT venue, symbol, budget, threshold_bps, coalesce(alerts, 0) AS alerts
    FROM (FROM budgets, settings)
    LEFT JOIN {{spread_firings}} AS fired USING (venue, symbol, threshold_bps)
)
SELECT * FROM tried
WHERE alerts <= budget
QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY threshold_bps) = 1
