SELECT consultant,
       count(*) AS transactions_count,
       count(DISTINCT client_id) FILTER (client_ok) AS n_clients,
       coalesce(sum(money), 0)::DOUBLE AS total_revenue,
       avg(money) AS avg_amount,
       coalesce(sum(money) FILTER (net_worth_category = 'Высокий капитал'), 0)::DOUBLE AS high_tier_revenue,
       coalesce(sum(money) FILTER (month = latest_month), 0)::DOUBLE AS last_month_revenue
FROM (SELECT *, max(month) OVER () AS latest_month FROM joined_transactions)
GROUP BY consultant
