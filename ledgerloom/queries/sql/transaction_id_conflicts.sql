SELECT lower(t.transaction_id) AS id_lower,
       count(*) AS n_rows,
       count(DISTINCT t.transaction_id) AS n_spellings,
       count(DISTINCT [t.client_id, t.transaction_date, t.amount, t.service, t.payment_method, t.city, t.consultant])
           AS n_versions,
       count(*) FILTER (reason IS NULL) AS n_kept,
       CASE WHEN n_kept > 1 THEN 'counted_twice' WHEN n_kept = 1 THEN 'kept'
            WHEN bool_or(date_ok) THEN 'lost' ELSE 'unusable' END AS outcome
FROM trimmed_transactions t JOIN judged_transactions USING (row_no)
WHERE t.id_ok
GROUP BY 1
HAVING count(*) > 1
