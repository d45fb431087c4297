-- Building block: the entries that the caller's `tested` rows breach.
SELECT tested.* EXCLUDE (metrics, previous_metrics), rule.* EXCLUDE (set_id),
       metrics[metric] AS value,
       if(min_rows >= 2 AND previous_ts >= ts - lookback, previous_metrics[metric], NULL) AS prev_value
FROM tested JOIN risk_rules AS rule USING (set_id)
WHERE rule_id IS NOT NULL
  AND coalesce(scope_venue, venue) = venue
  AND coalesce(scope_symbol, symbol) = symbol
  AND CASE op WHEN '>' THEN value > threshold
              WHEN '>=' THEN value >= threshold
              WHEN '<' THEN value < threshold
              WHEN '<=' THEN value <= threshold
              WHEN 'abs>' THEN abs(value) > threshold
              WHEN 'pct_change>' THEN abs((value - prev_value) / nullif(prev_value, 0)) * 100 > threshold
      END
