-- The first copy of each key, and every row without a whole key.
SELECT * EXCLUDE (landed_at),
    read_utc(landed_at) AS _ingested_at,
    CAST(read_utc(landed_at) AS DATE) AS _ingestion_date
FROM inventory_snapshot
QUALIFY product_id IS NULL OR store_id IS NULL OR snapshot_date IS NULL OR 1 = row_number() OVER (
    PARTITION BY product_id, store_id,
        coalesce(CAST(read_date(snapshot_date) AS VARCHAR), snapshot_date)
    ORDER BY
        landed_at, snapshot_date NULLS FIRST, warehouse_id NULLS FIRST,
        stock_on_hand NULLS FIRST, stock_reserved NULLS FIRST, reorder_level NULLS FIRST
)
