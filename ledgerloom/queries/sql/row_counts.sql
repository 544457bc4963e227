SELECT (SELECT count(*) FROM kept_transactions) AS transactions_count,
       (SELECT count(*) FROM clean_clients) AS clients_count
