SELECT *, row_number() OVER (ORDER BY total_revenue DESC, net_worth_category)::INT AS revenue_rank
FROM (SELECT net_worth_category, coalesce(sum(money), 0)::DOUBLE AS total_revenue FROM joined_transactions GROUP BY 1)
