SELECT count(*) - count(COLUMNS('^(amount|service|payment_method|city|consultant)$')) FROM kept_transactions
