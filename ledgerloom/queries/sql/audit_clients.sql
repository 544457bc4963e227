SELECT count(*) AS input_rows,
       count(*) FILTER (client_id = 'НЕУКАЗАННЫЙ_ID') AS client_id_replaced,
       count(*) FILTER (NOT kept) AS duplicates_removed,
       count(*) FILTER (kept AND age_number < 0) AS age_negative,
       count(*) FILTER (kept AND coalesce(age_number < 0, true)) AS age_missing,
       count(*) FILTER (kept AND gender NOT IN ('Женщина', 'Мужчина')) AS gender_invalid,
       count(*) FILTER (kept AND coalesce(gender, '') NOT IN ('Женщина', 'Мужчина')) AS gender_missing,
       count(*) FILTER (kept AND net_worth_number < 0) AS net_worth_negative,
       count(*) FILTER (kept AND coalesce(net_worth_number < 0, true)) AS net_worth_missing,
       count(*) FILTER (kept) AS output_rows
FROM judged_clients
