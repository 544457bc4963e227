SELECT row_no, 'id' AS field, 'not_a_uuid' AS issue, id AS raw_value
FROM judged_clients WHERE client_id = 'НЕУКАЗАННЫЙ_ID'
UNION ALL SELECT row_no, 'id', 'duplicate', id FROM judged_clients WHERE NOT kept
UNION ALL SELECT row_no, 'age', 'negative', age FROM judged_clients WHERE kept AND age_number < 0
UNION ALL SELECT row_no, 'age', 'not_a_number', age
FROM judged_clients WHERE kept AND age IS NOT NULL AND age_number IS NULL
UNION ALL SELECT row_no, 'net_worth', 'negative', net_worth FROM judged_clients WHERE kept AND net_worth_number < 0
UNION ALL SELECT row_no, 'net_worth', 'not_a_number', net_worth
FROM judged_clients WHERE kept AND net_worth IS NOT NULL AND net_worth_number IS NULL
UNION ALL SELECT row_no, 'gender', 'not_allowed', gender
FROM judged_clients WHERE kept AND gender NOT IN ('Женщина', 'Мужчина')
