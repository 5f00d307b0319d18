WITH buyers AS (
    SELECT customer_id,
        (max(max(transaction_date::DATE)) OVER () - max(transaction_date::DATE))::INT
            AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(round(sum(amount), 2), 0)::DOUBLE AS monetary,
        count(*) OVER () AS n
    FROM priced_lines
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INT AS monetary_score
FROM buyers
