WITH stores AS (
    SELECT store_id, min(_ingested_at) AS _ingested_at FROM silver_inventory_snapshot GROUP BY ALL
)
SELECT year(transaction_date)::INT AS transaction_year,
    month(transaction_date)::INT AS transaction_month,
    max(greatest(s._ingested_at, c._ingested_at, p._ingested_at, stores._ingested_at))
        >= '2026-03-01' AS refreshed,
    count(*) FILTER (s._ingested_at < '2026-03-01') AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (p._ingested_at IS NULL) AS unmatched_products,
    round(sum(amount), 2)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS gross_profit
FROM priced_lines AS s
LEFT JOIN silver_customer_master AS c USING (customer_id)
LEFT JOIN silver_product_catalog AS p USING (product_id)
LEFT JOIN stores USING (store_id)
GROUP BY 1, 2
