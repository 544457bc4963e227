WITH file_words AS (
    SELECT file_id, path, unnest(regexp_extract_all(lower(content), '[\pL\pN]+')) AS word FROM file_texts
), search_words AS (
    SELECT query_id, len(words) AS n_words, unnest(words) AS word
    FROM (SELECT query_id, list_distinct(regexp_extract_all(lower(query_text), '[\pL\pN]+')) AS words FROM saved_searches)
)
SELECT query_id, file_id, path, count(*) AS occurrences
FROM search_words JOIN file_words USING (word)
GROUP BY query_id, file_id, path, n_words
HAVING count(DISTINCT word) = n_words
