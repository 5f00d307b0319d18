SELECT
    4 - bit_count(grouping(transaction_year, transaction_month, category, channel))::INT AS level,
    transaction_year, transaction_month, category, channel,
    count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS units, round(sum(amount), 2)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS gross_profit
FROM (
    SELECT *, year(transaction_date)::INT AS transaction_year,
        month(transaction_date)::INT AS transaction_month
    FROM priced_lines
)
GROUP BY ROLLUP (transaction_year, transaction_month, category, channel)
HAVING count(*) > 0
