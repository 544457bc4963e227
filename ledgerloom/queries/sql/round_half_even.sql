SELECT row_no, round_even(age * 100, 0) / 100 AS age, round_even(net_worth * 1000, 0) / 1000 AS net_worth
FROM nullify_negatives
