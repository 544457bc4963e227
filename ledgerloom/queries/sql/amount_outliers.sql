SELECT transaction_id, service, amount, q1, q3, CASE WHEN amount > q3 THEN 'high' ELSE 'low' END AS side
FROM (
    SELECT *,
           max(amount) FILTER (place = ceil(n / 4)) OVER (PARTITION BY service) AS q1,
           max(amount) FILTER (place = ceil(3 * n / 4)) OVER (PARTITION BY service) AS q3
    FROM (
        SELECT transaction_id, service, amount,
               row_number() OVER (PARTITION BY service ORDER BY amount) AS place,
               count(*) OVER (PARTITION BY service) AS n
        FROM kept_transactions
        WHERE amount IS NOT NULL
    )
)
WHERE amount > q3 + 3 * (q3 - q1) OR amount < q1 - 3 * (q3 - q1)
