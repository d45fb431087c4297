-- Building block: breaches and alerts of each market under each of the caller's `settings`.
WITH breached AS (
    SELECT venue, symbol, threshold_bps, cooloff_minutes, count(*) AS breaches,
           list([epoch_us(ts), 1] ORDER BY ts) AS tallies
    FROM {{current_features}} JOIN settings ON spread_bps > threshold_bps
    GROUP BY ALL
)
SELECT * EXCLUDE (tallies),
       list_reduce(tallies, lambda fired, breach:
           if(breach[1] - fired[1] >= cooloff_minutes * 60000000, [breach[1], fired[2] + 1], fired)
       )[2] AS alerts
FROM breached
