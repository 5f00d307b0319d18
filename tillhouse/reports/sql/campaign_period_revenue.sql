SELECT campaign_id, c.channel, budget,
    count(order_id) AS order_count, count(DISTINCT customer_id) AS customers,
    coalesce(sum(net), 0)::DOUBLE AS net_revenue,
    CASE WHEN budget > 0 THEN net_revenue / budget END AS revenue_per_budget
FROM silver_campaigns AS c
LEFT JOIN netted_orders
    ON order_date::DATE BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
GROUP BY 1, 2, 3
