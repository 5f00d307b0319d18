SELECT order_id, customer_id, status, event_id AS last_event_id, event_type AS last_event_type,
    occurred_at AS last_event_at, count(*) OVER (PARTITION BY order_id) AS event_count
FROM silver_order_events
WHERE occurred_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY occurred_at DESC,
        CASE event_type
            WHEN 'ORDER_CANCELLED' THEN 1 WHEN 'ORDER_DELIVERED' THEN 2 WHEN 'ORDER_SHIPPED' THEN 3
            WHEN 'ORDER_CONFIRMED' THEN 4 WHEN 'ORDER_PLACED' THEN 5 ELSE 6
        END,
        event_id DESC
)
