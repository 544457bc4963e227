SELECT service, total_revenue, named_rank AS revenue_rank FROM revenue_by_service WHERE service IS NOT NULL
