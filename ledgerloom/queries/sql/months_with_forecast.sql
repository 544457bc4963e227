SELECT month, 'actual' AS kind, transactions_count, total_revenue FROM monthly_stats
UNION ALL
SELECT next_month, 'forecast', predicted_transactions_count, predicted_revenue FROM forecast_next_month WHERE status = 'ok'
