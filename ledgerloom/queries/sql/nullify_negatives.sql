SELECT row_no, CASE WHEN age >= 0 THEN age END AS age, CASE WHEN net_worth >= 0 THEN net_worth END AS net_worth
FROM numeric_coerce
