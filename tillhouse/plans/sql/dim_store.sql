SELECT row_number() OVER (ORDER BY store_id) AS store_key,
    store_id, 'Store ' || replace(store_id, 'STORE_', '') AS store_name, 'Physical' AS store_type
FROM silver_inventory_snapshot
GROUP BY store_id
