SELECT * FROM kpi_summary
UNION ALL SELECT 'client_audit', name, value FROM (UNPIVOT (FROM audit_clients) ON COLUMNS(*))
UNION ALL SELECT 'transaction_audit', name, value FROM (UNPIVOT (FROM audit_transactions) ON COLUMNS(*))
UNION ALL SELECT 'tier_revenue', net_worth_category, total_revenue FROM revenue_by_wealth_tier
UNION ALL SELECT 'monthly_count', month, transactions_count FROM monthly_stats
UNION ALL SELECT 'monthly_revenue', month, total_revenue FROM monthly_stats
UNION ALL SELECT 'forecast_count', next_month, predicted_transactions_count FROM forecast_next_month WHERE status = 'ok'
UNION ALL SELECT 'forecast_revenue', next_month, predicted_revenue FROM forecast_next_month WHERE status = 'ok'
