SELECT client_id,
       CASE WHEN age_number >= 0 THEN round_even(age_number * 100, 0) / 100 END AS age,
       CASE WHEN gender IN ('Женщина', 'Мужчина') THEN gender END AS gender,
       CASE WHEN net_worth_number >= 0 THEN round_even(net_worth_number * 1000, 0) / 1000 END AS net_worth
FROM judged_clients
WHERE kept
