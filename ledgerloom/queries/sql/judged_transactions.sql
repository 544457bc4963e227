-- Every raw transaction row, parsed, with the first rule that drops it; null if none does.
SELECT *,
       CASE WHEN NOT id_ok THEN 'invalid_id'
            WHEN row_no > first_row_no THEN 'duplicate'
            WHEN transaction_date IS NULL THEN 'bad_date'
            WHEN NOT date_ok THEN 'out_of_range' END AS reason
FROM (
    SELECT *,
           strftime(transaction_date, '%Y-%m') AS month,
           coalesce(transaction_date BETWEEN '2000-01-01' AND '2035-12-31', false) AS date_ok,
           min(row_no) OVER (PARTITION BY transaction_id) AS first_row_no,
           amount::DECIMAL(18, 6) AS money
    FROM (
        SELECT * REPLACE (
            CASE WHEN client_ok THEN lower(client_id) ELSE 'НЕУКАЗАННЫЙ_ID' END AS client_id,
            CASE WHEN regexp_full_match(transaction_date, '\d{4}(-\d\d?){2} ([01]?\d|2[0-3])(:[0-5]?\d){2}')
                      AND transaction_date NOT LIKE '0000%'
                 THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_date,
            CASE WHEN regexp_full_match(regexp_replace(amount, '[ \xa0]', '', 'g'), '\d+([.,]\d+)?')
                 THEN replace(regexp_replace(amount, '[ \xa0]', '', 'g'), ',', '.')::DOUBLE END AS amount)
        FROM trimmed_transactions
    )
)
