WITH states AS (
    SELECT customer_id, read_utc(landed_at) AS valid_from, struct_pack(
        first_name, last_name, email, phone_number,
        country := read_lower(country), loyalty_tier := read_lower(loyalty_tier)
    ) AS tracked
    FROM customer_master
    WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
        AND registration_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, landed_at
        ORDER BY first_name, last_name, email NULLS FIRST, phone_number NULLS FIRST,
            gender NULLS FIRST, birth_date NULLS FIRST, registration_date,
            loyalty_tier NULLS FIRST, country NULLS FIRST
    )
), openings AS (
    SELECT * FROM states
    QUALIFY lag(tracked) OVER (PARTITION BY customer_id ORDER BY valid_from)
        IS DISTINCT FROM tracked
)
SELECT customer_id, (row_number() OVER life)::INT AS version, tracked.*, valid_from,
    lead(valid_from) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from)
