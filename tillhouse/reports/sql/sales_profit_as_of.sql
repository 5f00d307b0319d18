SELECT transaction_id, s.product_id, transaction_date, valid_from AS catalog_landed_at,
    tracked.price AS price_as_of, tracked.cost AS cost_as_of,
    round(quantity * (read_exact(price_as_of) - read_exact(cost_as_of)), 2)::DOUBLE AS list_profit,
    round(quantity * (read_exact(unit_price) - read_exact(cost_as_of)), 2)::DOUBLE
        AS realised_profit
FROM silver_sales_transactions AS s
LEFT JOIN catalog_states AS c ON c.product_id = s.product_id AND valid_from <= transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from DESC) = 1
