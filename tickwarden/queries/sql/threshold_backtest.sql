WITH settings AS (
    FROM unnest([10, 15, 20, 25, 35, 50, 100]) AS thresholds(threshold_bps),
         unnest([1, 3, 5, 15]) AS cooloffs(cooloff_minutes)
),
every_setting AS (FROM (SELECT DISTINCT venue FROM features_1m), settings)
SELECT venue, threshold_bps, cooloff_minutes, coalesce(sum(breaches), 0)::BIGINT AS breaches,
       coalesce(sum(alerts), 0)::BIGINT AS alerts, count(symbol) AS markets_alerted
FROM every_setting LEFT JOIN {{spread_firings}} AS fired USING (venue, threshold_bps, cooloff_minutes)
GROUP BY ALL
