SELECT
    event_id,
    read_upper(event_type) AS event_type,
    read_timestamp(occurred_at) AS occurred_at,
    store_id,
    customer_id,
    customer_type,
    sensor_id,
    _ingested_at,
    _ingestion_date
FROM bronze_footfall AS raw
WHERE
    raw.event_id IS NOT NULL AND raw.event_type IS NOT NULL AND raw.occurred_at IS NOT NULL
    AND raw.store_id IS NOT NULL
