SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    channel, currency, count(*) AS order_count,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    round(sum(read_exact(total_amount)), 2)::DOUBLE AS gross_amount,
    coalesce(round(sum(read_exact(discount_amount)), 2), 0)::DOUBLE AS discounts,
    coalesce(round(sum(read_exact(shipping_cost)), 2), 0)::DOUBLE AS shipping,
    sum(net)::DOUBLE AS net_revenue, avg(total_amount) AS average_order_value
FROM netted_orders
GROUP BY ALL
