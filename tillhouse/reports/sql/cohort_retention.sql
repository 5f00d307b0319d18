WITH lines AS (
    SELECT customer_id, amount, date_trunc('month', transaction_date)::DATE AS sale_month,
        min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM priced_lines
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
