WITH passes AS (SELECT max(received_at) AS now FROM raw_book_l1)
SELECT * FROM {{snapshots}}
