SELECT 'raw' AS layer, 'sales_transactions' AS table_name, count(*) AS row_count
FROM sales_transactions
UNION ALL SELECT 'raw', 'customer_master', count(*) FROM customer_master
UNION ALL SELECT 'raw', 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'raw', 'inventory_snapshot', count(*) FROM inventory_snapshot
UNION ALL SELECT 'raw', 'ecommerce_orders', count(*) FROM ecommerce_orders
UNION ALL SELECT 'raw', 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'raw', 'order_events', count(*) FROM order_events
UNION ALL SELECT 'raw', 'clickstream', count(*) FROM clickstream
UNION ALL SELECT 'raw', 'footfall', count(*) FROM footfall
UNION ALL SELECT 'bronze', 'bronze_sales_transactions', count(*) FROM bronze_sales_transactions
UNION ALL SELECT 'bronze', 'bronze_customer_master', count(*) FROM bronze_customer_master
UNION ALL SELECT 'bronze', 'bronze_product_catalog', count(*) FROM bronze_product_catalog
UNION ALL SELECT 'bronze', 'bronze_inventory_snapshot', count(*) FROM bronze_inventory_snapshot
UNION ALL SELECT 'bronze', 'bronze_orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze', 'bronze_campaigns', count(*) FROM bronze_campaigns
UNION ALL SELECT 'bronze', 'bronze_order_events', count(*) FROM bronze_order_events
UNION ALL SELECT 'bronze', 'bronze_clickstream', count(*) FROM bronze_clickstream
UNION ALL SELECT 'bronze', 'bronze_footfall', count(*) FROM bronze_footfall
UNION ALL SELECT 'silver', 'silver_sales_transactions', count(*) FROM silver_sales_transactions
UNION ALL SELECT 'silver', 'silver_customer_master', count(*) FROM silver_customer_master
UNION ALL SELECT 'silver', 'silver_product_catalog', count(*) FROM silver_product_catalog
UNION ALL SELECT 'silver', 'silver_inventory_snapshot', count(*) FROM silver_inventory_snapshot
UNION ALL SELECT 'silver', 'silver_orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver', 'silver_campaigns', count(*) FROM silver_campaigns
UNION ALL SELECT 'silver', 'silver_order_events', count(*) FROM silver_order_events
UNION ALL SELECT 'silver', 'silver_clickstream', count(*) FROM silver_clickstream
UNION ALL SELECT 'silver', 'silver_footfall', count(*) FROM silver_footfall
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold', 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'gold', 'dim_campaign', count(*) FROM dim_campaign
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'gold', 'fact_inventory', count(*) FROM fact_inventory
UNION ALL SELECT 'gold', 'fact_clickstream', count(*) FROM fact_clickstream
UNION ALL SELECT 'gold', 'fact_footfall', count(*) FROM fact_footfall
