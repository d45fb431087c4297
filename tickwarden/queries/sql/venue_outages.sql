WITH arrivals AS {{raw_rows}},
outages AS (
    SELECT venue, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY venue ORDER BY received_at) AS resumed_at
    FROM arrivals
    QUALIFY resumed_at > silent_from + INTERVAL 5 SECOND
)
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000 AS silent_ms,
       (SELECT count(*) FROM arrivals
        WHERE arrivals.venue != outages.venue AND received_at > silent_from AND received_at < resumed_at
       ) AS other_venue_rows
FROM outages
