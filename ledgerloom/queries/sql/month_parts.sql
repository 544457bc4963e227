SELECT transaction_id, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month_of_year, month,
       strftime(transaction_date + INTERVAL 1 MONTH, '%Y-%m') AS next_month
FROM kept_transactions
