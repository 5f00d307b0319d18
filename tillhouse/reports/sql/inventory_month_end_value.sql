WITH closing AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS snapshot_month
    FROM silver_inventory_snapshot
    WHERE stock_on_hand IS NOT NULL
    QUALIFY snapshot_date
        = max(snapshot_date) OVER (PARTITION BY store_id, product_id, snapshot_month)
)
SELECT snapshot_month, store_id, category,
    count(*) AS products, count(*) FILTER (cost IS NULL) AS uncosted_products,
    sum(stock_on_hand)::BIGINT AS closing_units,
    round(sum(stock_on_hand * read_exact(cost)), 2)::DOUBLE AS cost_value,
    round(sum(stock_on_hand * read_exact(price)), 2)::DOUBLE AS retail_value
FROM closing
LEFT JOIN silver_product_catalog USING (product_id)
GROUP BY ALL
