WITH arrived AS (
    SELECT * REPLACE (2 * seq::HUGEINT AS seq) FROM raw_book_l1
    UNION ALL BY NAME
    SELECT * REPLACE (2 * seq::HUGEINT + 1 AS seq)
    FROM {{feed_records}} WHERE kind = 'quote' AND reason IS NULL
),
clocked AS (
    SELECT *, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS closes_at,
           max(received_at) OVER (PARTITION BY venue) AS venue_clock
    FROM arrived
),
quotes AS (FROM clocked WHERE received_at < closes_at AND closes_at <= venue_clock),
features AS {{closing_features}},
tested AS (FROM {{rows_under_every_set}} WHERE ts >= saved_at AND ts < replaced_at)
SELECT * EXCLUDE (feature_ts) FROM {{fired_alerts}}
