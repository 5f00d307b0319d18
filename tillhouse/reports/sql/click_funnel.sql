-- A session's path spells its views, clicks and cart events as v, c and a.
WITH paths AS (
    SELECT min(occurred_at)::DATE AS session_date,
        first(device_type ORDER BY occurred_at, event_id) AS device_type,
        string_agg(
            CASE event_type
                WHEN 'PAGE_VIEW' THEN 'v' WHEN 'PRODUCT_CLICK' THEN 'c' WHEN 'ADD_TO_CART' THEN 'a'
            END,
            '' ORDER BY occurred_at, event_id
        ) AS path
    FROM silver_clickstream
    WHERE occurred_at IS NOT NULL
    GROUP BY session_id
)
SELECT session_date, device_type, count(*) AS sessions,
    count(*) FILTER (path LIKE '%v%') AS viewed,
    count(*) FILTER (path LIKE '%v%c%') AS clicked,
    count(*) FILTER (path LIKE '%v%c%a%') AS carted,
    carted / nullif(viewed, 0) AS cart_rate
FROM paths
GROUP BY session_date, device_type
