SELECT *,
       round_even(n / sum(n) OVER () * 100 * 100, 0) / 100 AS "percent",
       row_number() OVER (ORDER BY n DESC, payment_method)::INT AS share_rank
FROM (SELECT coalesce(payment_method, 'Не указано') AS payment_method, count(*) AS n FROM kept_transactions GROUP BY 1)
