SELECT now.service, now.month, now.total_revenue,
       now.total_revenue / nullif(month_ago.total_revenue, 0) AS month_ratio,
       now.total_revenue / nullif(year_ago.total_revenue, 0) AS year_ratio,
       sum(now.total_revenue) OVER (PARTITION BY now.service, year(now.first_day) ORDER BY now.month)
           AS year_to_date_revenue
FROM service_months now
LEFT JOIN service_months month_ago
    ON month_ago.service IS NOT DISTINCT FROM now.service AND month_ago.first_day + INTERVAL 1 MONTH = now.first_day
LEFT JOIN service_months year_ago
    ON year_ago.service IS NOT DISTINCT FROM now.service AND year_ago.first_day + INTERVAL 1 YEAR = now.first_day
