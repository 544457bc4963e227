SELECT row_no, id_ok AS has_transaction_id, client_ok AS has_client_id FROM trimmed_transactions
