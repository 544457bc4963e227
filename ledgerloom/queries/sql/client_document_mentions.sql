SELECT lower(code) AS client_id, file_id, path, count(*) AS n_mentions,
       bool_or(lower(code) IN (SELECT client_id FROM clean_clients)) AS is_known
FROM (SELECT file_id, path, unnest(regexp_extract_all(content, '[A-Za-z0-9-]+')) AS code FROM file_texts)
WHERE regexp_full_match(code, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
GROUP BY 1, 2, 3
