WITH passes AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(received_at)), max(received_at), INTERVAL 1 MINUTE
    )) AS now
    FROM raw_book_l1
)
SELECT * FROM {{snapshots}}
