SELECT customer_id, row_number() OVER (ORDER BY load_number, customer_id) AS customer_key,
    load_number
FROM (
    SELECT customer_id, CASE WHEN _ingested_at < '2026-03-01' THEN 1 ELSE 2 END AS load_number
    FROM silver_customer_master
)
