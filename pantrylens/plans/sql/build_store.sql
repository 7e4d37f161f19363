SELECT * FROM built_objects
