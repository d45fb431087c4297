WITH mids AS (SELECT *, bid_price + ask_price AS twice FROM {{minute_mids}})
SELECT birch.symbol AS asset, birch.minute_start, alder.mid AS alder_mid, birch.mid AS birch_mid,
       (birch.twice - alder.twice)::DOUBLE / (birch.twice + alder.twice)::DOUBLE * 20000 AS gap_bps
FROM mids AS alder
JOIN mids AS birch ON alder.symbol = birch.symbol || 'usd' AND alder.minute_start = birch.minute_start
WHERE alder.venue = 'alder' AND birch.venue = 'birch'
