SELECT 'transactions_count' AS metric, NULL::VARCHAR AS item, transactions_count::DOUBLE AS value FROM row_counts
UNION ALL SELECT 'clients_count', NULL, clients_count FROM row_counts
UNION ALL SELECT 'top_services', service, orders_count FROM top_services_by_orders
UNION ALL SELECT 'avg_amount_by_city', city, avg_amount FROM avg_amount_by_city
UNION ALL SELECT 'revenue_by_service', service, total_revenue FROM revenue_by_service
UNION ALL SELECT 'top_service_by_revenue', service, total_revenue FROM top_service_by_revenue
UNION ALL SELECT 'payment_percent', payment_method, "percent" FROM payment_method_share
UNION ALL SELECT 'last_month_revenue', NULL, last_month_revenue FROM latest_month_revenue
