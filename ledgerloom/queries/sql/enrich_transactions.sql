SELECT transaction_id, client_id, transaction_date, amount, service, payment_method, city, consultant,
       age, gender, net_worth, net_worth_category
FROM joined_transactions
