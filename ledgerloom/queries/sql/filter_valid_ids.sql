SELECT * EXCLUDE (received_at)
FROM raw_transactions
WHERE row_no IN (SELECT row_no FROM trimmed_transactions WHERE id_ok)
