-- Each product's price, cost and activity in each delivery that holds a complete row of it.
SELECT product_id, read_utc(landed_at) AS valid_from, struct_pack(
    price := read_double(price), cost := read_double(cost), is_active := read_boolean(is_active)
) AS tracked
FROM product_catalog
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND price IS NOT NULL AND is_active IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, landed_at
    ORDER BY product_name, category, subcategory NULLS FIRST, brand NULLS FIRST, price,
        cost NULLS FIRST, launch_date NULLS FIRST, is_active
)
