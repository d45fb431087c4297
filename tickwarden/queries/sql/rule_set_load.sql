SELECT risk_rules.* REPLACE (coalesce(description, rule_id) AS description,
                             coalesce(severity, 'warn') AS severity,
                             coalesce(actions, []) AS actions),
       coalesce(lookback_minutes, 5) AS lookback_minutes,
       coalesce(min_rows, 2) AS min_rows,
       coalesce(cooloff_minutes, 3) AS cooloff_minutes,
       CASE WHEN rule_id IS NULL OR metric IS NULL OR op IS NULL OR threshold IS NULL THEN 'missing_field'
            WHEN metric NOT IN ('spread_bps', 'depth_10bps_bid', 'depth_10bps_ask', 'imbalance',
                                'freshness_ms') THEN 'unknown_metric'
            WHEN op NOT IN ('>', '>=', '<', '<=', 'abs>', 'pct_change>') THEN 'unknown_op'
            WHEN row_number() OVER (PARTITION BY set_id, rule_id ORDER BY entry_id) > 1 THEN 'repeated_id'
       END AS problem
FROM risk_rules LEFT JOIN rule_sets USING (set_id)
