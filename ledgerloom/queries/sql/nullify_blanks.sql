SELECT * EXCLUDE (received_at, id_ok, client_ok) FROM trimmed_transactions
