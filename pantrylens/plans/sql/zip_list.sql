SELECT DISTINCT zip_code FROM zip_areas
