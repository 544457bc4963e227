SELECT month, row_number() OVER (ORDER BY month) - 1 AS month_index,
       count(*) AS transactions_count, coalesce(sum(money), 0)::DOUBLE AS total_revenue
FROM kept_transactions
GROUP BY month
