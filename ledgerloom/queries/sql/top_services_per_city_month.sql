SELECT *, row_number() OVER (PARTITION BY month, city ORDER BY orders_count DESC, service)::INT AS orders_rank
FROM (
    SELECT month, city, coalesce(service, 'Не указано') AS service,
           count(*) AS orders_count, coalesce(sum(money), 0)::DOUBLE AS total_revenue
    FROM kept_transactions
    GROUP BY 1, 2, 3
)
QUALIFY orders_rank <= 5
