WITH paired AS (
    SELECT seq, venue, lag(seq) OVER copies AS previous_seq,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER copies AS micros
    FROM feed_frames
    WHERE payload IS NOT NULL
    WINDOW copies AS (PARTITION BY venue, payload ORDER BY received_at, seq)
)
SELECT seq, venue, previous_seq, micros // 1000 AS gap_ms FROM paired WHERE micros <= 180000000
