SELECT transaction_id, client_id, transaction_date, amount, service, payment_method, city, consultant,
       CASE WHEN received_at < '2025-07-01' THEN 'initial' ELSE strftime(received_at, '%Y-%m') END AS batch
FROM kept_transactions
