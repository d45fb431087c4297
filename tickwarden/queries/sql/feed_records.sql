-- Building block: every trade, quote and unreadable frame, with the reason if it is rejected.
WITH frames AS (FROM {{routed_frames}} WHERE venue IN ('alder', 'birch')),
tops AS (
    SELECT seq,
           max(px) FILTER (is_bid) AS bid_price,
           first(sz ORDER BY px DESC, place) FILTER (is_bid) AS bid_size,
           min(px) FILTER (NOT is_bid) AS ask_price,
           first(sz ORDER BY px, place) FILTER (NOT is_bid) AS ask_size
    FROM {{book_levels}}
    GROUP BY seq
),
listed_trades AS (
    SELECT seq, unnest(data -> '$[*]') AS item, generate_subscripts(data -> '$[*]', 1) - 1 AS pos
    FROM frames WHERE venue = 'birch' AND route = 'trade'
),
fields AS (
    SELECT seq, data -> 's' AS name,
           if(json_type(data, 'T') != 'NULL', data -> 'T', data -> 'E') AS millis,
           if(coalesce((data -> 'm')::VARCHAR, 'null') IN ('null', 'false', '0', '0.0', '""', '[]', '{}'),
              'buy', 'sell') AS side,
           [data ->> 'p', data ->> 'q'] AS texts
    FROM frames WHERE venue = 'alder' AND route = 'trade'
    UNION ALL BY NAME
    SELECT seq, data -> 's' AS name, data -> 'E' AS millis,
           [NULL, NULL, data ->> 'b', data ->> 'B', data ->> 'a', data ->> 'A'] AS texts
    FROM frames WHERE venue = 'alder' AND route = 'quote'
    UNION ALL BY NAME
    SELECT seq, pos, item -> 'coin' AS name, item -> 'time' AS millis,
           if(json_type(item, 'side') = 'VARCHAR', lower(item ->> 'side'), NULL) AS side,
           [item ->> 'px', item ->> 'sz'] AS texts
    FROM listed_trades
    UNION ALL BY NAME
    SELECT seq, data -> 'coin' AS name, if((data ->> 'time') = '0', NULL, data -> 'time') AS millis,
           [NULL, NULL, bid_price, bid_size, ask_price, ask_size]::VARCHAR[] AS texts
    FROM frames LEFT JOIN tops USING (seq) WHERE venue = 'birch' AND route = 'quote'
    UNION ALL BY NAME
    SELECT seq FROM frames WHERE route = 'invalid'
),
typed AS (
    SELECT *,
           if(json_type(name) = 'VARCHAR', lower(name ->> '$'), NULL) AS symbol,
           CASE WHEN json_type(millis) IN ('BIGINT', 'UBIGINT')
                THEN epoch_ms(millis::BIGINT) AT TIME ZONE 'UTC' END AS ts,
           [try_cast(text AS DECIMAL(28, 10)) FOR text IN texts] AS amounts
    FROM fields JOIN frames USING (seq)
)
SELECT seq, coalesce(pos, 0)::INT AS pos, route AS kind, ts, venue, symbol,
       amounts[1] AS price, amounts[2] AS size, side,
       amounts[3] AS bid_price, amounts[4] AS bid_size, amounts[5] AS ask_price, amounts[6] AS ask_size,
       received_at, payload,
       CASE WHEN route = 'invalid' THEN 'bad_json'
            WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN venue = 'alder' THEN if(list_count(amounts) < list_count(texts), 'bad_number', NULL)
            WHEN route = 'quote' THEN if(list_count(amounts) < 4, 'bad_book', NULL)
            WHEN coalesce(side, '') = '' THEN 'bad_side'
            WHEN list_count(amounts) < 2 THEN 'bad_number' END AS reason
FROM typed
