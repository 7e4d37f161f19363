SELECT * FROM quartered_zips WHERE zip_code = (SELECT min(zip_code) FROM zip_areas)
