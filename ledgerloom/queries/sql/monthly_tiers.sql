SELECT month, net_worth_category, count(*) AS transactions_count, coalesce(sum(money), 0)::DOUBLE AS total_revenue
FROM joined_transactions
GROUP BY ALL
