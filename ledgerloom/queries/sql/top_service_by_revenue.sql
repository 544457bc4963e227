SELECT service, total_revenue FROM revenue_by_service WHERE revenue_rank = 1
