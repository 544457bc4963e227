SELECT transaction_id, client_id, transaction_date, amount, service, payment_method, city, consultant,
       coalesce(sum(money) OVER (), 0)::DOUBLE AS last_month_revenue
FROM kept_transactions
WHERE month = (SELECT max(month) FROM kept_transactions)
