SELECT row_no, transaction_id, transaction_date FROM kept_transactions
