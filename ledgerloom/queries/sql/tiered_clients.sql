-- The clean clients with their wealth tier.
SELECT *,
       CASE WHEN net_worth IS NULL THEN 'Капитал не указан'
            WHEN net_worth < 100000 THEN 'Низкий капитал'
            WHEN net_worth <= 1000000 THEN 'Средний капитал'
            ELSE 'Высокий капитал' END AS net_worth_category
FROM clean_clients
