SELECT order_id, count(*) AS event_count,
    min(occurred_at) FILTER (event_type = 'ORDER_PLACED') AS placed_at,
    min(occurred_at) FILTER (event_type = 'ORDER_CONFIRMED') AS confirmed_at,
    min(occurred_at) FILTER (event_type = 'ORDER_SHIPPED') AS shipped_at,
    min(occurred_at) FILTER (event_type = 'ORDER_DELIVERED') AS delivered_at,
    min(occurred_at) FILTER (event_type = 'ORDER_CANCELLED') AS cancelled_at,
    floor(epoch(shipped_at - placed_at))::BIGINT AS seconds_to_ship,
    floor(epoch(delivered_at - placed_at))::BIGINT AS seconds_to_deliver,
    (
        confirmed_at < placed_at
        OR shipped_at < greatest(placed_at, confirmed_at)
        OR delivered_at < greatest(placed_at, confirmed_at, shipped_at)
        OR cancelled_at < greatest(placed_at, confirmed_at, shipped_at, delivered_at)
    ) IS TRUE AS out_of_sequence
FROM silver_order_events
WHERE occurred_at IS NOT NULL
GROUP BY order_id
