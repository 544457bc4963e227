SELECT row_no, age_number AS age, net_worth_number AS net_worth FROM judged_clients
