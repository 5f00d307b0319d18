SELECT
    order_id,
    customer_id,
    read_upper(order_status) AS order_status,
    read_timestamp(order_date) AS order_date,
    read_lower(channel) AS channel,
    read_double(total_amount) AS total_amount,
    currency,
    read_double(discount_amount) AS discount_amount,
    read_double(shipping_cost) AS shipping_cost,
    payment_method,
    shipping_address,
    _ingested_at,
    _ingestion_date
FROM bronze_orders AS raw
WHERE
    raw.order_id IS NOT NULL AND raw.customer_id IS NOT NULL AND raw.order_status IS NOT NULL
    AND raw.order_date IS NOT NULL AND raw.channel IS NOT NULL AND raw.total_amount IS NOT NULL
