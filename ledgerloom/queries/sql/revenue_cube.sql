SELECT grouping(month, city, service, net_worth_category)::INT AS level, month, city, service, net_worth_category,
       count(*) AS transactions_count,
       count(DISTINCT client_id) AS n_clients,
       coalesce(sum(money), 0)::DOUBLE AS total_revenue,
       avg(money) AS avg_amount
FROM joined_transactions
GROUP BY CUBE (month, city, service, net_worth_category)
HAVING count(*) > 0
