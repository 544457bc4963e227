-- Raw transaction rows with trimmed cells, blanks as nulls, and the ids judged.
SELECT *,
       coalesce(regexp_full_match(transaction_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), false) AS id_ok,
       coalesce(regexp_full_match(client_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), false) AS client_ok
FROM (
    SELECT row_no, received_at,
           nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no, received_at)),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), 'nan')
    FROM raw_transactions
)
