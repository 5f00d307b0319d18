SELECT
    product_id,
    product_name,
    read_lower(category) AS category,
    read_lower(subcategory) AS subcategory,
    brand,
    read_double(price) AS price,
    read_double(cost) AS cost,
    read_date(launch_date) AS launch_date,
    read_boolean(is_active) AS is_active,
    _ingested_at,
    _ingestion_date
FROM bronze_product_catalog AS raw
WHERE
    raw.product_id IS NOT NULL AND raw.product_name IS NOT NULL AND raw.category IS NOT NULL
    AND raw.price IS NOT NULL AND raw.is_active IS NOT NULL
