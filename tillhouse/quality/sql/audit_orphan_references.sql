WITH mentions (feed, field, id) AS (
    SELECT 'sales_transactions', 'customer_id', customer_id FROM silver_sales_transactions
    UNION ALL SELECT 'sales_transactions', 'product_id', product_id FROM silver_sales_transactions
    UNION ALL SELECT 'sales_transactions', 'store_id', store_id FROM silver_sales_transactions
    UNION ALL SELECT 'ecommerce_orders', 'customer_id', customer_id FROM silver_orders
    UNION ALL SELECT 'inventory_snapshot', 'product_id', product_id FROM silver_inventory_snapshot
    UNION ALL SELECT 'order_events', 'order_id', order_id FROM silver_order_events
    UNION ALL SELECT 'order_events', 'customer_id', customer_id FROM silver_order_events
    UNION ALL SELECT 'clickstream', 'product_id', product_id FROM silver_clickstream
    UNION ALL SELECT 'footfall', 'store_id', store_id FROM silver_footfall
    UNION ALL SELECT 'footfall', 'customer_id', customer_id FROM silver_footfall
), known (field, id) AS (
    SELECT 'customer_id', customer_id FROM silver_customer_master
    UNION SELECT 'product_id', product_id FROM silver_product_catalog
    UNION SELECT 'store_id', store_id FROM silver_inventory_snapshot
    UNION SELECT 'order_id', order_id FROM silver_orders
)
SELECT feed, m.field, count(*) AS total_rows,
    count(*) FILTER (m.id IS NULL) AS null_rows,
    count(m.id) FILTER (known.id IS NULL) AS orphan_rows,
    count(DISTINCT m.id) FILTER (known.id IS NULL) AS orphan_ids
FROM mentions AS m
LEFT JOIN known ON known.field = m.field AND known.id = m.id
GROUP BY ALL
