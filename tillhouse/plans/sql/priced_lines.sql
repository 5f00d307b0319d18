-- Sale lines with their catalog category, and their revenue and profit as exact decimals.
SELECT s.*, p.category, p.product_name, read_exact(total_price) AS amount,
    round(quantity * (read_exact(price) - read_exact(cost)), 2) AS profit
FROM silver_sales_transactions AS s
LEFT JOIN silver_product_catalog AS p USING (product_id)
