SELECT path, coalesce(file_type, '') AS file_type, coalesce(content, '') AS content FROM file_texts
