SELECT DISTINCT * FROM county_food_access
