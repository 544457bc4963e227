SELECT path, trim(regexp_replace(coalesce(text, ''), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS content
FROM extract_text_plain
