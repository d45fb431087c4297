-- Building block: the feature table without superseded rows.
SELECT * FROM features_1m
QUALIFY row_number() OVER (PARTITION BY ts, venue, symbol ORDER BY id DESC) = 1
