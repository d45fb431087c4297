SELECT * EXCLUDE (pos, received_at, payload, reason)
FROM {{feed_records}}
WHERE venue = 'alder' AND reason IS NULL
