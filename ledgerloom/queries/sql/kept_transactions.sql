-- The surviving transactions with their working columns.
SELECT * FROM judged_transactions WHERE reason IS NULL
