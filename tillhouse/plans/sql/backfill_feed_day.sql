SELECT * EXCLUDE (_ingestion_date)
FROM bronze_order_events AS first_copy
WHERE _ingestion_date = '2025-11-29' AND NOT EXISTS (
    SELECT 1 FROM order_events AS other
    WHERE other.event_id = first_copy.event_id AND read_utc(landed_at)::DATE <> '2025-11-29'
)
