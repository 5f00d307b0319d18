SELECT
    event_id,
    read_upper(event_type) AS event_type,
    read_timestamp(occurred_at) AS occurred_at,
    user_id,
    session_id,
    page_url,
    product_id,
    read_lower(device_type) AS device_type,
    geo_location,
    _ingested_at,
    _ingestion_date
FROM bronze_clickstream AS raw
WHERE
    raw.event_id IS NOT NULL AND raw.event_type IS NOT NULL AND raw.occurred_at IS NOT NULL
    AND raw.session_id IS NOT NULL AND raw.page_url IS NOT NULL
