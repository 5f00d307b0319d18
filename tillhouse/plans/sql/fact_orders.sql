SELECT order_id, customer_key, strftime(order_date, '%Y%m%d')::INT AS date_key,
    order_status, channel, total_amount, discount_amount, shipping_cost,
    net::DOUBLE AS net_revenue, payment_method, currency,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
FROM netted_orders
LEFT JOIN dim_customer USING (customer_id)
