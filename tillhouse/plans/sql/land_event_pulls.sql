SELECT feed, pull_id, position, landing_date,
    record ->> 'event_id' AS event_id,
    record ->> 'event_type' AS event_type,
    record ->> 'occurred_at' AS occurred_at,
    CASE feed
        WHEN 'order_events' THEN record ->> 'order_id'
        WHEN 'clickstream' THEN record ->> 'session_id'
        ELSE record ->> 'store_id'
    END AS subject_id
FROM pulled_records
WHERE feed IN ('order_events', 'clickstream', 'footfall')
