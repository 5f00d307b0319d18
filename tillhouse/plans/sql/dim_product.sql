SELECT row_number() OVER (ORDER BY product_id) AS product_key,
    product_id, product_name, category, subcategory, brand, price, cost,
    round(read_exact(price) - read_exact(cost), 2)::DOUBLE AS margin, launch_date, is_active
FROM silver_product_catalog
