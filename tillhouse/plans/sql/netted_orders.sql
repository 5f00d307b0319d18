-- Online orders with their net revenue as an exact decimal.
SELECT *, round(
    read_exact(total_amount)
    - coalesce(read_exact(discount_amount), 0)
    - coalesce(read_exact(shipping_cost), 0),
    2
) AS net
FROM silver_orders
