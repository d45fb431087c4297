WITH clock AS (SELECT max(received_at) AS now, date_trunc('minute', now) AS open_minute FROM raw_book_l1),
quotes AS (FROM raw_book_l1, clock WHERE ts >= open_minute - INTERVAL 3 MINUTE AND ts < open_minute),
fresh AS (
    SELECT built.* EXCLUDE (quote_ts)
                   REPLACE ((epoch_us(now) - epoch_us(quote_ts) + 500) // 1000 AS freshness_ms)
    FROM {{closing_features}} AS built, clock
)
SELECT *, true AS rebuilt FROM fresh
UNION ALL
SELECT * EXCLUDE (id), false FROM {{current_features}} AS stored ANTI JOIN fresh USING (ts, venue, symbol)
