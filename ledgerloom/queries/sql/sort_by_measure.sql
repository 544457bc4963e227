SELECT *, row_number() OVER (ORDER BY total_revenue DESC, client_id) AS revenue_rank
FROM (SELECT client_id, coalesce(sum(money), 0)::DOUBLE AS total_revenue FROM kept_transactions GROUP BY client_id)
