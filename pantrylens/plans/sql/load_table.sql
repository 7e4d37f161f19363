SELECT * FROM zip_areas
