SELECT seq, ts, venue, symbol, price, size, side
FROM raw_trades
SEMI JOIN {{listed_markets}} AS listed
       ON listed.venue = raw_trades.venue AND listed.symbol = upper(raw_trades.symbol)
