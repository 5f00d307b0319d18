SELECT * REPLACE (
    read_double(total_amount) AS total_amount,
    read_double(discount_amount) AS discount_amount,
    read_double(shipping_cost) AS shipping_cost
)
FROM (
    SELECT pull_id, page, position, landing_date,
        record ->> 'order_id' AS order_id,
        record ->> 'customer_id' AS customer_id,
        record ->> 'order_status' AS order_status,
        record ->> 'order_date' AS order_date,
        record ->> 'channel' AS channel,
        record ->> 'total_amount' AS total_amount,
        record ->> 'currency' AS currency,
        record ->> 'discount_amount' AS discount_amount,
        record ->> 'shipping_cost' AS shipping_cost,
        record ->> 'payment_method' AS payment_method,
        record ->> 'shipping_address' AS shipping_address
    FROM pulled_records
    WHERE feed = 'ecommerce_orders'
)
