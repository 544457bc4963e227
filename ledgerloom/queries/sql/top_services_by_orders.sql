SELECT *, row_number() OVER (ORDER BY orders_count DESC, service)::INT AS orders_rank
FROM (SELECT coalesce(service, 'Не указано') AS service, count(*) AS orders_count FROM kept_transactions GROUP BY 1)
QUALIFY orders_rank <= 5
