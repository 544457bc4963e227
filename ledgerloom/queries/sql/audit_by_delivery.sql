SELECT received_at::DATE AS delivery_date,
       count(*) AS input_rows,
       count(*) FILTER (reason = 'invalid_id') AS invalid_id_removed,
       count(*) FILTER (reason = 'duplicate') AS duplicates_removed,
       count(*) FILTER (id_ok AND row_no = first_row_no AND NOT client_ok) AS client_id_replaced,
       count(*) FILTER (reason = 'bad_date') AS bad_date_removed,
       count(*) FILTER (reason = 'out_of_range') AS out_of_range_removed,
       count(*) FILTER (reason IS NULL AND amount IS NULL) AS amount_missing,
       count(*) FILTER (reason IS NULL AND service IS NULL) AS service_missing,
       count(*) FILTER (reason IS NULL AND payment_method IS NULL) AS payment_method_missing,
       count(*) FILTER (reason IS NULL AND city IS NULL) AS city_missing,
       count(*) FILTER (reason IS NULL AND consultant IS NULL) AS consultant_missing,
       count(*) FILTER (reason IS NULL) AS output_rows
FROM judged_transactions
GROUP BY ALL
