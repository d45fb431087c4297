WITH records AS (
    SELECT venue, received_at,
           CASE WHEN venue = 'alder' AND json_type(doc, 'stream') = 'VARCHAR'
                THEN string_split(doc ->> 'stream', '@')[-1]
                WHEN venue = 'birch' AND json_type(doc, 'channel') = 'VARCHAR'
                THEN doc ->> 'channel' END AS topic,
           unnest(if(json_type(data) = 'ARRAY', data -> '$[*]', [data])) AS record
    FROM {{routed_frames}}
)
SELECT venue, topic, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS record_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM records, json_each(record) AS field
WHERE topic IS NOT NULL AND json_type(record) = 'OBJECT'
GROUP BY ALL
