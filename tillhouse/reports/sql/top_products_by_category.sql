WITH monthly AS (
    SELECT date_trunc('month', transaction_date)::DATE AS sale_month, category, product_id,
        product_name, sum(quantity)::BIGINT AS units, round(sum(amount), 2)::DOUBLE AS revenue
    FROM priced_lines
    WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT sale_month, category, (row_number() OVER best_first)::INT AS sales_rank,
    product_id, product_name, units, revenue
FROM monthly
WINDOW best_first AS (PARTITION BY sale_month, category ORDER BY revenue DESC, product_id)
QUALIFY sales_rank <= 10
