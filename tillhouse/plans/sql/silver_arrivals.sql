-- When each silver row of each feed landed.
SELECT 'sales_transactions' AS feed, _ingested_at FROM silver_sales_transactions
UNION ALL SELECT 'customer_master', _ingested_at FROM silver_customer_master
UNION ALL SELECT 'product_catalog', _ingested_at FROM silver_product_catalog
UNION ALL SELECT 'inventory_snapshot', _ingested_at FROM silver_inventory_snapshot
UNION ALL SELECT 'ecommerce_orders', _ingested_at FROM silver_orders
UNION ALL SELECT 'campaigns', _ingested_at FROM silver_campaigns
UNION ALL SELECT 'order_events', _ingested_at FROM silver_order_events
UNION ALL SELECT 'clickstream', _ingested_at FROM silver_clickstream
UNION ALL SELECT 'footfall', _ingested_at FROM silver_footfall
