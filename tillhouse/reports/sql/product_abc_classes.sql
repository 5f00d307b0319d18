WITH ranked AS (
    SELECT product_id, amount, row_number() OVER best_first AS sales_rank,
        sum(amount) OVER best_first AS so_far, sum(amount) OVER () AS total
    FROM (SELECT product_id, round(sum(amount), 2) AS amount FROM priced_lines GROUP BY ALL)
    WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS revenue, sales_rank,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
