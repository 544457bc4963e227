SELECT * REPLACE (CASE WHEN predicted < 0.000001 THEN 0 ELSE predicted END AS predicted)
FROM (
    SELECT service, month, measure, month_index AS n_train, actual,
           regr_intercept(actual, month_index) OVER earlier
               + regr_slope(actual, month_index) OVER earlier * month_index AS predicted,
           last_value(actual) OVER earlier AS previous
    FROM (
        SELECT service, month, month_index,
               unnest(['transactions_count', 'total_revenue']) AS measure,
               unnest([transactions_count::DOUBLE, total_revenue]) AS actual
        FROM service_months
    )
    WINDOW earlier AS (PARTITION BY service, measure ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE n_train > 1
