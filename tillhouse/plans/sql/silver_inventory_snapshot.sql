SELECT
    read_date(snapshot_date) AS snapshot_date,
    product_id,
    store_id,
    warehouse_id,
    read_int(stock_on_hand) AS stock_on_hand,
    read_int(stock_reserved) AS stock_reserved,
    read_int(reorder_level) AS reorder_level,
    _ingested_at,
    _ingestion_date
FROM bronze_inventory_snapshot AS raw
WHERE
    raw.snapshot_date IS NOT NULL AND raw.product_id IS NOT NULL AND raw.store_id IS NOT NULL
    AND raw.stock_on_hand IS NOT NULL
