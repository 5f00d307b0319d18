WITH timed (feed, landed_at, moment) AS (
    SELECT 'sales_transactions', _ingested_at, transaction_date FROM silver_sales_transactions
    UNION ALL
    SELECT 'inventory_snapshot', _ingested_at, snapshot_date FROM silver_inventory_snapshot
    UNION ALL SELECT 'ecommerce_orders', _ingested_at, order_date FROM silver_orders
    UNION ALL SELECT 'order_events', _ingested_at, occurred_at FROM silver_order_events
    UNION ALL SELECT 'clickstream', _ingested_at, occurred_at FROM silver_clickstream
    UNION ALL SELECT 'footfall', _ingested_at, occurred_at FROM silver_footfall
), due AS (
    SELECT *, CASE
        WHEN feed IN ('sales_transactions', 'inventory_snapshot')
            THEN date_trunc('day', moment) + INTERVAL '30 hours 30 minutes'
        WHEN feed = 'ecommerce_orders' THEN date_trunc('hour', moment) + INTERVAL 75 MINUTES
        ELSE moment + INTERVAL 20 MINUTES
    END AS deadline
    FROM timed
    WHERE moment IS NOT NULL
)
SELECT feed, landed_at::DATE AS landing_date, count(*) AS records,
    count(*) FILTER (landed_at > deadline) AS late_records,
    count(*) FILTER (landed_at < moment) AS early_records,
    floor(max(epoch_us(landed_at) - epoch_us(moment)) * 0.000001)::BIGINT AS max_delay_seconds
FROM due
GROUP BY ALL
