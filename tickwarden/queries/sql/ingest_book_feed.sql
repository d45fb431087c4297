SELECT * EXCLUDE (received_at, payload, reason)
FROM {{feed_records}}
WHERE venue = 'birch' AND reason IS NULL
