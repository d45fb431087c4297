-- Building block: each frame with its JSON object, if it is one, and its route.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM feed_frames
)
SELECT *, doc -> 'data' AS data,
       CASE WHEN doc IS NULL THEN 'invalid'
            WHEN venue = 'alder' AND ends_with(doc ->> 'stream', '@trade') THEN 'trade'
            WHEN venue = 'alder' AND ends_with(doc ->> 'stream', '@bookTicker') THEN 'quote'
            WHEN venue = 'birch' AND (doc ->> 'channel') = 'trades'
                 AND json_type(doc, 'data') = 'ARRAY' THEN 'trade'
            WHEN venue = 'birch' AND (doc ->> 'channel') = 'l2Book'
                 AND json_type(doc, 'data') = 'OBJECT' THEN 'quote'
            ELSE 'ignored' END AS route
FROM parsed
