SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INT AS value_rank
FROM (SELECT column_name, coalesce(cell, '<пусто>') AS value, count(*) AS n FROM category_cells GROUP BY ALL)
