WITH cells AS (
    SELECT 'sales_transactions' AS feed, field, cell FROM sales_transactions
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (landed_at))))
    UNION ALL SELECT 'customer_master', field, cell FROM customer_master
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (landed_at))))
    UNION ALL SELECT 'product_catalog', field, cell FROM product_catalog
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (landed_at))))
    UNION ALL SELECT 'inventory_snapshot', field, cell FROM inventory_snapshot
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (landed_at))))
), classed AS (
    SELECT feed, field, CASE
        WHEN cell IS NULL THEN NULL
        WHEN read_boolean(cell) IS NOT NULL THEN 'boolean'
        WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN 'integer'
        WHEN read_double(cell) IS NOT NULL THEN 'double'
        WHEN read_timestamp(cell) IS NOT NULL THEN 'timestamp'
        ELSE 'string'
    END AS class
    FROM cells
)
SELECT feed, field,
    count(*) FILTER (class IS NULL) AS null_values,
    count(*) FILTER (class = 'boolean') AS boolean_values,
    count(*) FILTER (class = 'integer') AS integer_values,
    count(*) FILTER (class = 'double') AS double_values,
    count(*) FILTER (class = 'timestamp') AS timestamp_values,
    count(*) FILTER (class = 'string') AS text_values,
    CASE
        WHEN count(DISTINCT class) = 1 THEN min(class)
        WHEN bool_and(class IN ('integer', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM classed
GROUP BY feed, field
