SELECT client_id, net_worth, net_worth_category FROM tiered_clients
