SELECT row_no, id AS client_id, age, gender, net_worth FROM raw_clients
