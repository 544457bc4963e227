SELECT coalesce(sum(COLUMNS(* EXCLUDE (delivery_date))), 0)::BIGINT FROM audit_by_delivery
