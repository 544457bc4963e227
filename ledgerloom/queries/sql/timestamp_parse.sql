SELECT row_no, raw.transaction_date AS raw_value, judged.transaction_date
FROM raw_transactions raw JOIN judged_transactions judged USING (row_no)
