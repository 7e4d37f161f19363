SELECT 'county' AS page,
       unnest(['counties_tracked', 'avg_insecurity_rate', 'worst_insecurity_rate',
               'total_meal_gap']) AS figure,
       unnest([counties_tracked::VARCHAR, round(avg_insecurity_rate::DECIMAL(28, 9), 1) || '%',
               round(worst_insecurity_rate::DECIMAL(28, 9), 1) || '%',
               round(total_meal_gap::DECIMAL(28, 3), 1) || 'M']) AS text
FROM county_headlines
UNION ALL
SELECT 'partner', unnest(['total_partners', 'total_meals', 'avg_meals_per_dollar']),
       unnest([total_partners::VARCHAR, total_meals_text,
               round(avg_meals_per_dollar::DECIMAL(28, 9), 2)::VARCHAR])
FROM partner_headlines
