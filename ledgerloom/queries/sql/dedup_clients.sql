SELECT row_no, client_id, age, gender, net_worth FROM judged_clients WHERE kept
