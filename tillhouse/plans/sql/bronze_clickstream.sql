-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM clickstream
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY
        landed_at, event_type NULLS FIRST, occurred_at NULLS FIRST, user_id NULLS FIRST,
        session_id NULLS FIRST, page_url NULLS FIRST, product_id NULLS FIRST,
        device_type NULLS FIRST, geo_location NULLS FIRST
)
