-- Building block: the numeric levels of every two-sided book.
WITH sides AS (
    SELECT seq, is_bid, data -> 'levels' -> if(is_bid, 0, 1) AS side
    FROM {{routed_frames}}, (VALUES (true), (false)) AS both_sides(is_bid)
    WHERE venue = 'birch' AND route = 'quote' AND json_array_length(data, 'levels') = 2
),
listed AS (
    SELECT seq, is_bid, unnest(side -> '$[*]') AS level, generate_subscripts(side -> '$[*]', 1) AS place
    FROM sides
)
SELECT seq, is_bid, place,
       try_cast(level ->> 'px' AS DECIMAL(28, 10)) AS px,
       try_cast(level ->> 'sz' AS DECIMAL(28, 10)) AS sz
FROM listed
WHERE px IS NOT NULL AND sz IS NOT NULL
