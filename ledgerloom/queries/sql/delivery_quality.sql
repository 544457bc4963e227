SELECT received_at::DATE - days_back AS window_start,
       count(*) AS n_rows,
       count(*) FILTER (NOT id_ok) AS invalid_id,
       count(*) FILTER (NOT client_ok) AS invalid_client,
       count(*) FILTER (NOT date_ok) AS bad_date,
       count(*) FILTER (amount IS NULL) AS bad_amount,
       count(*) FILTER (date_ok AND transaction_date < received_at - INTERVAL 7 DAY) AS late_rows
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM judged_transactions)
GROUP BY ALL
