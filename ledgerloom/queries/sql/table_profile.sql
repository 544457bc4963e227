SELECT table_name, column_name, column_no::INT AS column_no,
       CASE WHEN column_name IN ('age', 'net_worth', 'amount') THEN 'double'
            WHEN column_name = 'transaction_date' THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       (filled ->> column_name)::BIGINT AS non_null, n_rows - non_null AS n_null, n_rows
FROM (
    SELECT *, unnest(json_keys(filled)) AS column_name, generate_subscripts(json_keys(filled), 1) AS column_no
    FROM (
        SELECT 'clean_clients' AS table_name, (SELECT count(*) FROM clean_clients) AS n_rows, to_json(counts) AS filled
        FROM (SELECT count(COLUMNS(*)) FROM clean_clients) counts
        UNION ALL
        SELECT 'clean_transactions', (SELECT count(*) FROM clean_transactions), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM clean_transactions) counts
        UNION ALL
        SELECT 'enrich_transactions', (SELECT count(*) FROM enrich_transactions), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM enrich_transactions) counts
    )
)
