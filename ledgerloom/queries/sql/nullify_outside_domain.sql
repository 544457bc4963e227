SELECT row_no, gender AS raw_value, CASE WHEN gender IN ('Женщина', 'Мужчина') THEN gender END AS gender FROM raw_clients
