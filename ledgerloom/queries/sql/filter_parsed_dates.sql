SELECT * FROM dedup_transactions WHERE transaction_date IS NOT NULL
