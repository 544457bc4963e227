SELECT client_id, net_worth_category,
       count(transaction_id) AS transactions_count,
       coalesce(sum(money), 0)::DOUBLE AS total_revenue,
       avg(money) AS avg_amount,
       min(transaction_date) AS first_at,
       max(transaction_date) AS last_at,
       first(service ORDER BY orders DESC, service) AS top_service
FROM tiered_clients
LEFT JOIN (SELECT *, count(service) OVER (PARTITION BY client_id, service) AS orders FROM kept_transactions)
    USING (client_id)
GROUP BY 1, 2
