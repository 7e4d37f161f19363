SELECT name, row_count FROM built_objects WHERE kind = 'extract'
