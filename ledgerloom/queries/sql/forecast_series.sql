SELECT month, month_index, transactions_count, 'actual' AS kind FROM monthly_stats QUALIFY count(*) OVER () > 1
UNION ALL
SELECT next_month, n_months, predicted_transactions_count, 'forecast' FROM forecast_next_month WHERE status = 'ok'
