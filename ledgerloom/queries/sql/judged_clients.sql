-- Every raw client record with its client id, its parsed numbers and whether it is kept.
SELECT *, row_no = min(row_no) OVER (PARTITION BY client_id) AS kept
FROM (
    SELECT *,
           coalesce(lower(nullif(regexp_extract(id,
               '(?i)^[\pZ\t-\r\x1c-\x1f\x85]*([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})[\pZ\t-\r\x1c-\x1f\x85]*$',
               1), '')), 'НЕУКАЗАННЫЙ_ID') AS client_id,
           nullif(nullif(try_cast(regexp_extract(COLUMNS('^(age|net_worth)$'),
               '^[\pZ\t-\r\x1c-\x1f\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x1c-\x1f\x85]*$',
               1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS "\1_number"
    FROM raw_clients
)
