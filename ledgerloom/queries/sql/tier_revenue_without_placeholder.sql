SELECT net_worth_category,
       coalesce(moved.n, 0) AS transactions_count,
       coalesce(moved.revenue, 0)::DOUBLE AS total_revenue,
       coalesce(unmoved.total_revenue, 0) AS revenue_with_placeholder
FROM (SELECT unnest(['Капитал не указан', 'Низкий капитал', 'Средний капитал', 'Высокий капитал']) AS net_worth_category)
LEFT JOIN (
    SELECT CASE WHEN client_ok THEN net_worth_category ELSE 'Капитал не указан' END AS net_worth_category,
           count(*) AS n, sum(money) AS revenue
    FROM joined_transactions
    GROUP BY 1
) moved USING (net_worth_category)
LEFT JOIN revenue_by_wealth_tier unmoved USING (net_worth_category)
