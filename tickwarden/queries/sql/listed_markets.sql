-- Building block: the markets that each subscription names.
SELECT DISTINCT subscription_id, venue, upper(trim(entry, E' \t\r\n')) AS symbol
FROM subscriptions, unnest(string_split(symbol_list, ',')) AS entries(entry)
WHERE symbol != ''
