SELECT row_no, raw.amount AS raw_value, judged.amount
FROM raw_transactions raw JOIN judged_transactions judged USING (row_no)
