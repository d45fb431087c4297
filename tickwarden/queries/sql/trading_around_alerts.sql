SELECT id, a.ts, a.venue, a.symbol, rule_id,
       count(size) FILTER (t.ts < a.ts) AS trades_before,
       count(size) FILTER (t.ts >= a.ts) AS trades_after,
       coalesce(sum(size) FILTER (t.ts < a.ts), 0) AS volume_before,
       coalesce(sum(size) FILTER (t.ts >= a.ts), 0) AS volume_after
FROM risk_events AS a
LEFT JOIN (FROM raw_trades WHERE size > 0) AS t
       ON t.venue = a.venue AND t.symbol = a.symbol
      AND t.ts >= a.ts - INTERVAL 5 MINUTE AND t.ts < a.ts + INTERVAL 5 MINUTE
GROUP BY id, a.ts, a.venue, a.symbol, rule_id
