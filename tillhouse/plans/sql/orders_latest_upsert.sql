WITH latest AS (
    SELECT *, min(landed_at) OVER (PARTITION BY order_id) AS first_at
    FROM ecommerce_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
        AND order_date IS NOT NULL AND channel IS NOT NULL AND total_amount IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY landed_at DESC, customer_id, order_status, order_date, channel, total_amount,
            currency NULLS FIRST, discount_amount NULLS FIRST, shipping_cost NULLS FIRST
    )
)
SELECT order_id, customer_id,
    read_upper(order_status) AS order_status,
    read_timestamp(order_date) AS order_date,
    read_double(total_amount) AS total_amount,
    read_double(discount_amount) AS discount_amount,
    read_double(shipping_cost) AS shipping_cost,
    read_utc(first_at) AS first_landed_at,
    read_utc(landed_at) AS last_landed_at
FROM latest
