WITH latest AS (
    SELECT * FROM silver_inventory_snapshot
    WHERE snapshot_date IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id, product_id)
)
SELECT i.store_id, i.product_id, snapshot_date, stock_on_hand, reorder_level,
    stock_on_hand::BIGINT - coalesce(stock_reserved, 0) AS stock_available,
    coalesce(sum(quantity), 0)::BIGINT AS units_28d,
    CASE WHEN units_28d > 0 THEN 28 * greatest(stock_available, 0) / units_28d END AS days_of_cover
FROM latest AS i
LEFT JOIN silver_sales_transactions AS s ON s.store_id = i.store_id AND s.product_id = i.product_id
    AND transaction_date::DATE BETWEEN snapshot_date - 27 AND snapshot_date
WHERE stock_on_hand <= reorder_level
GROUP BY 1, 2, 3, 4, 5, 6
