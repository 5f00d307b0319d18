SELECT transaction_id, order_id, customer_key, product_key, store_key,
    strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    quantity, unit_price, total_price, profit::DOUBLE AS gross_profit, channel,
    year(transaction_date)::INT AS transaction_year,
    month(transaction_date)::INT AS transaction_month
FROM priced_lines
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
