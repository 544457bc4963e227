SELECT month,
       nullif(count(*) FILTER (in_old), 0) AS old_count,
       sum(coalesce(money, 0)) FILTER (in_old)::DOUBLE AS old_revenue,
       count(*) FILTER (in_new) AS new_count,
       coalesce(sum(money) FILTER (in_new), 0)::DOUBLE AS new_revenue,
       CASE WHEN old_count IS NULL THEN 'new' WHEN bool_and(in_old = in_new) THEN 'unchanged' ELSE 'restated' END AS outcome
FROM (
    SELECT month, money, date_ok, reason IS NULL AS in_new,
           row_no IS NOT DISTINCT FROM
               min(row_no) FILTER (received_at < '2025-07-01') OVER (PARTITION BY transaction_id) AS in_old
    FROM judged_transactions
    WHERE id_ok
)
WHERE date_ok AND (in_old OR in_new)
GROUP BY month
