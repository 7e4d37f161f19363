SELECT county_name, grocery_stores_per_10k, low_income_low_access_pct, insecurity_rate,
       if(grocery_stores_per_10k < 1.5, 'Critically Underserved',
          if(grocery_stores_per_10k < 2.5, 'Underserved', 'Adequately Served'))
           AS grocery_access_tier
FROM food_access JOIN insecurity USING (county_name, year)
WHERE year = 2023
