SELECT
    customer_id,
    first_name,
    last_name,
    email,
    phone_number,
    gender,
    read_date(birth_date) AS birth_date,
    read_date(registration_date) AS registration_date,
    read_lower(country) AS country,
    read_lower(loyalty_tier) AS loyalty_tier,
    _ingested_at,
    _ingestion_date
FROM bronze_customer_master AS raw
WHERE
    raw.customer_id IS NOT NULL AND raw.first_name IS NOT NULL AND raw.last_name IS NOT NULL
    AND raw.registration_date IS NOT NULL
