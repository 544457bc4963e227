SELECT CASE WHEN n_months > 1 THEN 'ok' ELSE 'insufficient_data' END AS status,
       n_months,
       CASE WHEN n_months > 1
            THEN (SELECT strftime(max(transaction_date) + INTERVAL 1 MONTH, '%Y-%m') FROM kept_transactions)
       END AS next_month,
       round_even(max(predicted) FILTER (measure = 'transactions_count'), 0)::BIGINT AS predicted_transactions_count,
       round_even(max(predicted) FILTER (measure = 'total_revenue') * 100, 0) / 100 AS predicted_revenue
FROM (SELECT *, CASE WHEN n_months > 1 THEN greatest(intercept + slope * n_months, 0) END AS predicted FROM monthly_trend)
GROUP BY n_months
