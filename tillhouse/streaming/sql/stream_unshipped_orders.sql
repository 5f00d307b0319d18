SELECT order_id,
    first(customer_id ORDER BY occurred_at, event_id) FILTER (event_type = 'ORDER_PLACED')
        AS customer_id,
    min(occurred_at) FILTER (event_type = 'ORDER_PLACED') AS placed_at,
    placed_at + INTERVAL 48 HOURS AS deadline,
    min(occurred_at) FILTER (event_type IN ('ORDER_SHIPPED', 'ORDER_DELIVERED', 'ORDER_CANCELLED'))
        AS resolved_at
FROM silver_order_events
WHERE occurred_at IS NOT NULL
GROUP BY order_id
HAVING deadline < (SELECT max(read_utc(landed_at)) FROM order_events)
    AND (resolved_at <= deadline) IS NOT TRUE
