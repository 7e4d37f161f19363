SELECT * FROM directory_entries
