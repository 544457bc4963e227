SELECT max(last_month_revenue) AS last_month_revenue FROM latest_month_transactions
