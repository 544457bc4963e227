SELECT *, first_value(value) OVER (family ORDER BY n DESC, value) AS usual_value
FROM (SELECT column_name, cell AS value, count(*) AS n FROM category_cells WHERE cell IS NOT NULL GROUP BY ALL)
WINDOW family AS (
    PARTITION BY column_name, regexp_replace(replace(lower(value), 'ё', 'е'), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))
QUALIFY count(*) OVER family > 1
