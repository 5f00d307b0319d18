WITH lines AS (
    SELECT channel, transaction_date::DATE AS sale_date, transaction_id, amount
    FROM priced_lines
    WHERE year(transaction_date) BETWEEN 2020 AND 2030
), grid AS (
    SELECT channel, unnest(generate_series(
        min(min(sale_date)) OVER (), max(max(sale_date)) OVER (), INTERVAL 1 DAY
    ))::DATE AS sale_date
    FROM lines
    GROUP BY channel
), daily AS (
    SELECT channel, sale_date, count(transaction_id) AS transactions,
        coalesce(round(sum(amount), 2), 0) AS amount
    FROM grid
    LEFT JOIN lines USING (channel, sale_date)
    GROUP BY ALL
)
SELECT channel, sale_date, transactions, amount::DOUBLE AS revenue,
    (sum(amount) OVER (by_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(amount) OVER in_month)::DOUBLE AS revenue_month_to_date,
    (lag(amount, 7) OVER by_day)::DOUBLE AS revenue_week_ago
FROM daily
WINDOW by_day AS (PARTITION BY channel ORDER BY sale_date),
    in_month AS (PARTITION BY channel, date_trunc('month', sale_date) ORDER BY sale_date)
