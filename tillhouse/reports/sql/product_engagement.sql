WITH attention AS (
    SELECT product_id, category, count(event_id) AS web_events,
        count(*) FILTER (event_type = 'PRODUCT_CLICK') AS product_clicks,
        count(*) FILTER (event_type = 'ADD_TO_CART') AS cart_adds,
        count(DISTINCT session_id) AS sessions
    FROM silver_product_catalog
    LEFT JOIN silver_clickstream USING (product_id)
    GROUP BY ALL
)
SELECT attention.*, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(round(sum(read_exact(total_price)), 2), 0)::DOUBLE AS revenue,
    cart_adds / nullif(product_clicks, 0) AS cart_rate
FROM attention
LEFT JOIN silver_sales_transactions USING (product_id)
GROUP BY ALL
