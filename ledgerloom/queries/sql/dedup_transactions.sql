SELECT row_no, transaction_id, transaction_date FROM judged_transactions WHERE id_ok AND row_no = first_row_no
