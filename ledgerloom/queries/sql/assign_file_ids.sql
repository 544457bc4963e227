SELECT path, row_number() OVER (ORDER BY path) AS file_id FROM share_files
