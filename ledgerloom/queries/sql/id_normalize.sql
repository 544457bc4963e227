SELECT row_no, raw.client_id AS raw_value, judged.client_id
FROM raw_transactions raw JOIN judged_transactions judged USING (row_no)
