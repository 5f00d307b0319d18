WITH marked AS (
    SELECT *, occurred_at > lag(occurred_at) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM silver_clickstream
    WHERE user_id IS NOT NULL
        AND _ingested_at BETWEEN occurred_at AND occurred_at + INTERVAL 24 HOURS
    WINDOW in_order AS (PARTITION BY user_id ORDER BY occurred_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY occurred_at) AS visit
    FROM marked
)
SELECT user_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
    count(*) AS event_count, count(*) FILTER (event_type = 'ADD_TO_CART') AS cart_adds
FROM numbered
GROUP BY user_id, visit
