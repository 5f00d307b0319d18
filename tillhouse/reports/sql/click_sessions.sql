SELECT session_id,
    first(user_id ORDER BY occurred_at, event_id) FILTER (user_id IS NOT NULL) AS user_id,
    min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
    first(page_url ORDER BY occurred_at, event_id) AS entry_page,
    last(page_url ORDER BY occurred_at, event_id) AS exit_page,
    count(*) AS event_count, count(*) FILTER (event_type = 'ADD_TO_CART') AS cart_adds,
    count(DISTINCT product_id) AS products_seen, count(*) = 1 AS is_bounce
FROM silver_clickstream
WHERE occurred_at IS NOT NULL
GROUP BY session_id
