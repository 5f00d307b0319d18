-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM customer_master
QUALIFY customer_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY
        landed_at, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST,
        phone_number NULLS FIRST, gender NULLS FIRST, birth_date NULLS FIRST,
        registration_date NULLS FIRST, loyalty_tier NULLS FIRST, country NULLS FIRST
)
