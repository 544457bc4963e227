-- One row per clean transaction and category column.
SELECT unnest(['service', 'payment_method', 'city', 'consultant']) AS column_name,
       unnest([service, payment_method, city, consultant]) AS cell
FROM kept_transactions
