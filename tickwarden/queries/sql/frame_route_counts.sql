SELECT venue, date_trunc('minute', received_at) AS minute_start, route,
       count(*) AS frames, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM {{routed_frames}}
GROUP BY ALL
