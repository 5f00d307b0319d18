SELECT
    transaction_id,
    order_id,
    customer_id,
    product_id,
    read_int(quantity) AS quantity,
    read_double(unit_price) AS unit_price,
    read_double(total_price) AS total_price,
    read_lower(channel) AS channel,
    store_id,
    read_timestamp(transaction_date) AS transaction_date,
    _ingested_at,
    _ingestion_date
FROM bronze_sales_transactions AS raw
WHERE
    raw.transaction_id IS NOT NULL AND raw.product_id IS NOT NULL AND raw.quantity IS NOT NULL
    AND raw.unit_price IS NOT NULL AND raw.channel IS NOT NULL
