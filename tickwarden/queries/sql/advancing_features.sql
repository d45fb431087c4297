-- Building block: feature rows that are later than all of their market's rows inserted before.
SELECT * FROM features_1m
QUALIFY coalesce(ts > max(ts) OVER (
    PARTITION BY venue, symbol ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)
