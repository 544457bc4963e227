SELECT *,
       row_number() OVER (ORDER BY total_revenue DESC, service NULLS LAST)::INT AS revenue_rank,
       CASE WHEN service IS NOT NULL
            THEN row_number() OVER (ORDER BY service IS NULL, total_revenue DESC, service) END::INT AS named_rank
FROM (SELECT service, coalesce(sum(money), 0)::DOUBLE AS total_revenue FROM kept_transactions GROUP BY service)
