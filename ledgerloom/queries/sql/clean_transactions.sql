SELECT transaction_id, client_id, transaction_date, amount, service, payment_method, city, consultant
FROM kept_transactions
