SELECT
    event_id,
    read_upper(event_type) AS event_type,
    read_timestamp(occurred_at) AS occurred_at,
    order_id,
    customer_id,
    read_upper(status) AS status,
    warehouse_id,
    carrier,
    _ingested_at,
    _ingestion_date
FROM bronze_order_events AS raw
WHERE
    raw.event_id IS NOT NULL AND raw.event_type IS NOT NULL AND raw.occurred_at IS NOT NULL
    AND raw.order_id IS NOT NULL AND raw.customer_id IS NOT NULL
