SELECT path, file_type, CASE WHEN text IS NULL THEN 'error' ELSE 'ok' END AS status, text
FROM (
    SELECT path, lower(right(path, 3)) AS file_type, regexp_replace(try(decode(body)), '\r\n?', chr(10), 'g') AS text
    FROM share_files
    WHERE regexp_matches(path, '(?i)[^./][^/]*\.(txt|csv)$')
)
