SELECT count(*) AS total_partners, coalesce(sum(annual_meals_delivered), 0)::BIGINT AS total_meals,
       format('{:,}', total_meals) AS total_meals_text,
       avg(meals_per_dollar) AS avg_meals_per_dollar
FROM rated_partners
