SELECT measure, n_months,
       CASE WHEN n_months > 1 THEN slope END AS slope,
       CASE WHEN n_months > 1 THEN intercept END AS intercept
FROM (
    SELECT 'transactions_count' AS measure, count(*) AS n_months,
           regr_slope(transactions_count, month_index) AS slope,
           regr_intercept(transactions_count, month_index) AS intercept
    FROM monthly_stats
    UNION ALL
    SELECT 'total_revenue', count(*), regr_slope(total_revenue, month_index), regr_intercept(total_revenue, month_index)
    FROM monthly_stats
)
