WITH leveled AS (
    SELECT date_trunc('hour', received_at) AS hour_start, if(is_total, 'all', venue) AS shown_as, is_total,
           is_trade, (venue, symbol) AS market,
           count(*) OVER (PARTITION BY shown_as, is_total, date_trunc('second', received_at)) AS in_second
    FROM {{raw_rows}}, (VALUES (false), (true)) AS levels(is_total)
)
SELECT hour_start, shown_as AS venue, is_total, count(*) FILTER (is_trade) AS trades,
       count(*) FILTER (NOT is_trade) AS quotes, count(DISTINCT market) AS markets,
       max(in_second) AS peak_rows_per_second
FROM leveled
GROUP BY ALL
