WITH doors AS (
    SELECT store_id, occurred_at::DATE AS business_date, count(*) AS people
    FROM silver_footfall
    WHERE event_type = 'STORE_ENTRY' AND occurred_at IS NOT NULL
    GROUP BY ALL
), tills AS (
    SELECT store_id, transaction_date::DATE AS business_date,
        count(DISTINCT order_id) AS receipts, round(sum(amount), 2)::DOUBLE AS takings
    FROM priced_lines
    WHERE channel = 'in_store' AND store_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, business_date, coalesce(people, 0) AS entries, coalesce(receipts, 0) AS baskets,
    coalesce(takings, 0) AS revenue, baskets / people AS conversion,
    revenue / people AS revenue_per_entry
FROM doors
FULL JOIN tills USING (store_id, business_date)
