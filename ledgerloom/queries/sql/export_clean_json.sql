SELECT * REPLACE (strftime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date) FROM clean_transactions
