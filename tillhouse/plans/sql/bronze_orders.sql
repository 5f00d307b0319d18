-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM ecommerce_orders
QUALIFY order_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        landed_at, customer_id NULLS FIRST, order_status NULLS FIRST, order_date NULLS FIRST,
        channel NULLS FIRST, total_amount NULLS FIRST, currency NULLS FIRST,
        discount_amount NULLS FIRST, shipping_cost NULLS FIRST, payment_method NULLS FIRST,
        shipping_address NULLS FIRST
)
