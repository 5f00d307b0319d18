WITH contents AS (
    SELECT DISTINCT order_id, product_id
    FROM silver_sales_transactions
    WHERE order_id IS NOT NULL AND quantity > 0
), items AS (
    SELECT *, count(DISTINCT order_id) OVER () AS total,
        count(*) OVER (PARTITION BY product_id) / total AS share
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
), pairs AS (
    SELECT order_id, i.total, [s.product_id, i.product_id] AS members, s.share * i.share AS chance
    FROM items AS s JOIN items AS i USING (order_id)
    WHERE i.product_id > s.product_id
    QUALIFY count(*) OVER (PARTITION BY s.product_id, i.product_id) >= 5
), triples AS (
    SELECT order_id, i.total, s.members || [product_id] AS members, s.chance * share AS chance
    FROM pairs AS s JOIN items AS i USING (order_id)
    WHERE product_id > s.members[-1]
    QUALIFY count(*) OVER (PARTITION BY s.members, product_id) >= 5
), quadruples AS (
    SELECT order_id, i.total, s.members || [product_id] AS members, s.chance * share AS chance
    FROM triples AS s JOIN items AS i USING (order_id)
    WHERE product_id > s.members[-1]
    QUALIFY count(*) OVER (PARTITION BY s.members, product_id) >= 5
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size,
    count(*) AS baskets, baskets / total AS support, support / chance AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY members, total, chance
