-- Building block: each minute's last valid quote, and its return if the minute before has one.
WITH closes AS (
    SELECT venue, symbol, date_trunc('minute', ts) AS minute_start, mid, bid_price, ask_price
    FROM {{valid_quotes}}
    QUALIFY row_number() OVER (PARTITION BY venue, symbol, minute_start ORDER BY ts DESC, seq DESC) = 1
)
SELECT closes.*, ln(closes.mid / earlier.mid) AS log_return
FROM closes
LEFT JOIN closes AS earlier
       ON (earlier.venue, earlier.symbol) = (closes.venue, closes.symbol)
      AND earlier.minute_start = closes.minute_start - INTERVAL 1 MINUTE
