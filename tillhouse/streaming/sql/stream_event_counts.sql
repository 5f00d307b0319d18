WITH pushed AS (
    SELECT d.feed, event_id, read_upper(event_type) AS event_type,
        read_timestamp(occurred_at) AS occurred_at, read_utc(enqueued_at) AS enqueued_at
    FROM decode_event_messages AS d
    JOIN event_messages USING (message_id)
)
SELECT feed, event_type, time_bucket(INTERVAL 15 MINUTES, occurred_at) AS window_start,
    window_start + INTERVAL 15 MINUTES AS window_end, count(DISTINCT event_id) AS event_count
FROM pushed
WHERE event_id IS NOT NULL AND event_type IS NOT NULL
    AND enqueued_at BETWEEN occurred_at AND occurred_at + INTERVAL 20 MINUTES
GROUP BY 1, 2, 3
