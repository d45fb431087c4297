WITH quotes AS (
    SELECT *, date_trunc('minute', ts) + INTERVAL 4 MINUTE AS settles_at
    FROM {{feed_records}}
    WHERE kind = 'quote' AND reason IS NULL
      AND received_at < settles_at AND settles_at <= (SELECT max(received_at) FROM feed_frames)
),
features AS {{closing_features}}
SELECT * FROM {{current_rule_alerts}}
