SELECT row_no, reason, CASE WHEN reason = 'duplicate' THEN first_row_no END AS first_row_no,
       raw.transaction_id AS raw_transaction_id, raw.transaction_date AS raw_transaction_date
FROM judged_transactions JOIN raw_transactions raw USING (row_no)
WHERE reason IS NOT NULL
