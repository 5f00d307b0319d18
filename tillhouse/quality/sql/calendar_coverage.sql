WITH keys (date_key, fact) AS (
    SELECT date_key, 'sales' FROM fact_sales
    UNION ALL SELECT date_key, 'orders' FROM fact_orders
    UNION ALL SELECT date_key, 'inventory' FROM fact_inventory
    UNION ALL SELECT date_key, 'clickstream' FROM fact_clickstream
    UNION ALL SELECT date_key, 'footfall' FROM fact_footfall
)
SELECT * EXCLUDE (fact),
    count(*) FILTER (fact = 'sales') AS fact_sales_rows,
    count(*) FILTER (fact = 'orders') AS fact_orders_rows,
    count(*) FILTER (fact = 'inventory') AS fact_inventory_rows,
    count(*) FILTER (fact = 'clickstream') AS fact_clickstream_rows,
    count(*) FILTER (fact = 'footfall') AS fact_footfall_rows
FROM (SELECT * FROM dim_date FULL JOIN keys USING (date_key))
GROUP BY ALL
