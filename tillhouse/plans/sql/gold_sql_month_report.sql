SELECT store_name, loyalty_tier, isodow(transaction_date) > 5 AS is_weekend,
    count(*) AS transactions,
    round(sum(amount), 2)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS gross_profit
FROM priced_lines
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_customer USING (customer_id)
WHERE strftime(transaction_date, '%Y-%m') = '2025-12'
GROUP BY ALL
