SELECT *, row_number() OVER (ORDER BY avg_amount DESC NULLS LAST, city NULLS LAST)::INT AS amount_rank
FROM (SELECT city, avg(money) AS avg_amount FROM kept_transactions GROUP BY city)
