-- The surviving transactions with their working columns and their client's values.
SELECT t.*, c.age, c.gender, c.net_worth,
       coalesce(c.net_worth_category, 'Капитал не указан') AS net_worth_category
FROM kept_transactions t LEFT JOIN tiered_clients c USING (client_id)
