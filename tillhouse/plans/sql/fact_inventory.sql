SELECT product_key, store_key, strftime(snapshot_date, '%Y%m%d')::INT AS date_key,
    stock_on_hand, stock_reserved,
    coalesce(stock_on_hand, 0)::BIGINT - coalesce(stock_reserved, 0) AS stock_available,
    reorder_level, (stock_on_hand <= reorder_level) IS TRUE AS needs_reorder, warehouse_id,
    year(snapshot_date)::INT AS snapshot_year, month(snapshot_date)::INT AS snapshot_month
FROM silver_inventory_snapshot
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
