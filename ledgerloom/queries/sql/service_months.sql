-- Each service's own monthly series.
SELECT service, month, (month || '-01')::DATE AS first_day,
       row_number() OVER (PARTITION BY service ORDER BY month) - 1 AS month_index,
       count(*) AS transactions_count, coalesce(sum(money), 0)::DOUBLE AS total_revenue
FROM kept_transactions
GROUP BY service, month
