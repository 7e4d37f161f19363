SELECT county AS county_name, count(*) AS partners, sum(annual_meals_delivered)::BIGINT AS meals
FROM partners GROUP BY county
