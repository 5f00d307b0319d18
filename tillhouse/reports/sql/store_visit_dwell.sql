WITH visits AS (
    SELECT event_id AS entry_event_id, store_id, customer_id, occurred_at AS entered_at,
        CASE WHEN lead(event_type) OVER doors = 'STORE_EXIT' THEN lead(occurred_at) OVER doors END
            AS exited_at
    FROM silver_footfall
    WHERE event_type IN ('STORE_ENTRY', 'STORE_EXIT')
        AND customer_id IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW doors AS (
        PARTITION BY store_id, customer_id, occurred_at::DATE
        ORDER BY occurred_at, event_type = 'STORE_EXIT', event_id
    )
    QUALIFY event_type = 'STORE_ENTRY'
)
SELECT v.*, floor(epoch(exited_at - entered_at))::BIGINT AS dwell_seconds,
    CASE WHEN exited_at IS NOT NULL THEN coalesce(round(sum(amount), 2), 0)::DOUBLE END AS spend
FROM visits AS v
LEFT JOIN priced_lines AS s ON s.store_id = v.store_id AND s.customer_id = v.customer_id
    AND channel = 'in_store' AND transaction_date BETWEEN entered_at AND exited_at
GROUP BY 1, 2, 3, 4, 5
