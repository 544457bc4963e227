SELECT CASE WHEN client_id = 'НЕУКАЗАННЫЙ_ID' THEN 'placeholder'
            WHEN c.client_id IS NULL THEN 'unknown_client'
            WHEN t.client_id IS NULL THEN 'no_transactions'
            ELSE 'matched' END AS match_kind,
       count(DISTINCT client_id) AS n_clients,
       count(transaction_id) AS transactions_count,
       coalesce(sum(money), 0)::DOUBLE AS total_revenue
FROM kept_transactions t FULL JOIN clean_clients c USING (client_id)
GROUP BY 1
