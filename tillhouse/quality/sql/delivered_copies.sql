-- Every raw row of every feed, in one shape.
SELECT * FROM (
    SELECT 'sales_transactions', transaction_id, NULL, NULL,
        transaction_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM sales_transactions
    UNION ALL
    SELECT 'customer_master', customer_id, NULL, NULL,
        customer_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM customer_master
    UNION ALL
    SELECT 'product_catalog', product_id, NULL, NULL,
        product_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM product_catalog
    UNION ALL
    SELECT 'inventory_snapshot', product_id, store_id,
        coalesce(CAST(read_date(snapshot_date) AS VARCHAR), snapshot_date),
        product_id IS NOT NULL AND store_id IS NOT NULL AND snapshot_date IS NOT NULL,
        read_utc(landed_at), list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM inventory_snapshot
    UNION ALL
    SELECT 'ecommerce_orders', order_id, NULL, NULL,
        order_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM ecommerce_orders
    UNION ALL
    SELECT 'campaigns', campaign_id, NULL, NULL,
        campaign_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM campaigns
    UNION ALL
    SELECT 'order_events', event_id, NULL, NULL,
        event_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM order_events
    UNION ALL
    SELECT 'clickstream', event_id, NULL, NULL,
        event_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM clickstream
    UNION ALL
    SELECT 'footfall', event_id, NULL, NULL,
        event_id IS NOT NULL, read_utc(landed_at),
        list_value(*COLUMNS(* EXCLUDE (landed_at)))
    FROM footfall
) AS copies (feed, record_id, store_id, snapshot_date, has_key, landed_at, fields)
