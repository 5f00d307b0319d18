SELECT channel, count(*) AS total_transactions,
    round(sum(amount), 2)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_gross_profit
FROM priced_lines
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, channel
