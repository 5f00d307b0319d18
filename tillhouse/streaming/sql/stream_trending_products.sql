WITH counts AS (
    SELECT window_start, product_id, count(*) AS event_count
    FROM (
        SELECT product_id,
            time_bucket(INTERVAL 15 MINUTES, occurred_at) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
        FROM silver_clickstream
        WHERE event_type IN ('PRODUCT_CLICK', 'ADD_TO_CART') AND product_id IS NOT NULL
            AND _ingested_at BETWEEN occurred_at AND occurred_at + INTERVAL 24 HOURS
    )
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    (row_number() OVER best_first)::INT AS trend_rank, product_id, event_count
FROM counts
WINDOW best_first AS (PARTITION BY window_start ORDER BY event_count DESC, product_id)
QUALIFY trend_rank <= 3
