WITH sold AS (
    SELECT order_id, count(*) AS lines, round(sum(read_exact(total_price)), 2) AS amount
    FROM silver_sales_transactions
    WHERE order_id IS NOT NULL AND channel <> 'in_store'
    GROUP BY ALL
), ordered AS (
    SELECT order_id, round(read_exact(total_amount), 2) AS amount FROM silver_orders
)
SELECT order_id, ordered.amount::DOUBLE AS order_amount, coalesce(lines, 0) AS line_count,
    sold.amount::DOUBLE AS line_amount, (ordered.amount - sold.amount)::DOUBLE AS difference,
    CASE
        WHEN ordered.order_id IS NULL THEN 'no_order'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN difference IS NULL THEN 'unknown_amount'
        WHEN difference = 0 THEN 'matched'
        ELSE 'amount_differs'
    END AS outcome
FROM ordered
FULL JOIN sold USING (order_id)
