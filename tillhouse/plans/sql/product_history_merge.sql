WITH openings AS (
    SELECT * FROM catalog_states
    QUALIFY lag(tracked) OVER (PARTITION BY product_id ORDER BY valid_from)
        IS DISTINCT FROM tracked
)
SELECT product_id, (row_number() OVER life)::INT AS version, tracked.*, valid_from,
    lead(valid_from) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW life AS (PARTITION BY product_id ORDER BY valid_from)
