-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM sales_transactions
QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        landed_at, order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
        quantity NULLS FIRST, unit_price NULLS FIRST, total_price NULLS FIRST,
        transaction_date NULLS FIRST, store_id NULLS FIRST, channel NULLS FIRST
)
