WITH snapshots AS (
    SELECT *, min(snapshot_date) FILTER (stock_on_hand > 0) OVER later AS restocked_date
    FROM silver_inventory_snapshot
    WHERE snapshot_date IS NOT NULL
    WINDOW later AS (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC)
)
SELECT store_id, product_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*) AS snapshots, restocked_date
FROM snapshots
WHERE stock_on_hand <= 0
GROUP BY ALL
