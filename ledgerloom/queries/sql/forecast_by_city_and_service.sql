SELECT city, service, n_months,
       CASE WHEN n_months > 1 THEN 'ok' ELSE 'insufficient_data' END AS status,
       CASE WHEN n_months > 1 THEN strftime(latest + INTERVAL 1 MONTH, '%Y-%m') END AS next_month,
       CASE WHEN n_months < 2 THEN NULL WHEN n < 0.000001 THEN 0 ELSE n END AS predicted_count,
       CASE WHEN n_months < 2 THEN NULL WHEN revenue < 0.000001 THEN 0 ELSE revenue END AS predicted_revenue
FROM (
    SELECT city, service, count(*) AS n_months, max(latest) AS latest,
           regr_intercept(n, x) + regr_slope(n, x) * count(*) AS n,
           regr_intercept(revenue, x) + regr_slope(revenue, x) * count(*) AS revenue
    FROM (
        SELECT city, service, max(transaction_date) AS latest, count(*) AS n, coalesce(sum(money), 0) AS revenue,
               row_number() OVER (PARTITION BY city, service ORDER BY month) - 1 AS x
        FROM kept_transactions
        GROUP BY city, service, month
    )
    GROUP BY city, service
)
