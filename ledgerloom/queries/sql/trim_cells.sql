SELECT row_no,
       regexp_replace(COLUMNS(* EXCLUDE (row_no, received_at)),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
FROM raw_transactions
