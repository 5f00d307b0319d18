SELECT customer_id, loyalty_tier, country,
    count(transaction_id) AS line_count, count(DISTINCT channel) AS channel_count,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS spend,
    min(transaction_date) AS first_purchase_at, max(transaction_date) AS last_purchase_at,
    (
        SELECT category FROM priced_lines AS own
        WHERE own.customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
    ) AS top_category,
    (SELECT count(*) FROM silver_orders AS o WHERE o.customer_id = c.customer_id) AS online_orders,
    (
        SELECT count(*) FROM silver_footfall AS f
        WHERE f.customer_id = c.customer_id AND event_type = 'STORE_ENTRY'
    ) AS store_entries
FROM silver_customer_master AS c
LEFT JOIN priced_lines USING (customer_id)
GROUP BY c.customer_id, loyalty_tier, country
