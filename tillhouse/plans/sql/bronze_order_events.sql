-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM order_events
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY
        landed_at, event_type NULLS FIRST, occurred_at NULLS FIRST, order_id NULLS FIRST,
        customer_id NULLS FIRST, status NULLS FIRST, warehouse_id NULLS FIRST,
        carrier NULLS FIRST
)
