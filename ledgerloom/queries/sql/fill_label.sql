SELECT transaction_id, coalesce(service, 'Не указано') AS service, coalesce(payment_method, 'Не указано') AS payment_method
FROM kept_transactions
