-- The standard rule file takes the place of the two rule tables.
WITH rule_sets(set_id, saved_at, lookback_minutes, min_rows, cooloff_minutes) AS (
    VALUES (0, 'epoch'::TIMESTAMPTZ, 5, 2, 3)
),
standard(rule_id, description, metric, op, threshold, severity, actions) AS (
    VALUES ('wide_spread', 'Bid-ask spread unusually wide',
            'spread_bps', '>', 25::DOUBLE, 'warn', ['reduce_position_size', 'widen_slippage']),
           ('thin_bid_liquidity', 'Weak bid-side depth near mid',
            'depth_10bps_bid', '<', 5, 'warn', ['limit_long_entries']),
           ('thin_ask_liquidity', 'Weak ask-side depth near mid',
            'depth_10bps_ask', '<', 5, 'warn', ['limit_short_entries']),
           ('orderbook_imbalance', 'Strong order book imbalance detected',
            'imbalance', 'abs>', 0.7, 'info', ['monitor_only']),
           ('stale_market_data', 'Market data feed appears stale',
            'freshness_ms', '>', 5000, 'critical', ['halt_trading', 'alert_oncall'])
),
risk_rules AS (
    SELECT *, row_number() OVER () AS entry_id, 0 AS set_id,
           NULL::VARCHAR AS scope_venue, NULL::VARCHAR AS scope_symbol
    FROM standard
),
features AS {{minute_features}}
SELECT * FROM {{current_rule_alerts}}
