-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM product_catalog
QUALIFY product_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY
        landed_at, product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
        brand NULLS FIRST, price NULLS FIRST, cost NULLS FIRST, launch_date NULLS FIRST,
        is_active NULLS FIRST
)
