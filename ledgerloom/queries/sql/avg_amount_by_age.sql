SELECT age, count(amount) AS n_amounts, avg(money) AS avg_amount
FROM joined_transactions
WHERE age IS NOT NULL
GROUP BY age
