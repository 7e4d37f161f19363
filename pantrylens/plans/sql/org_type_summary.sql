SELECT org_type, count(*) AS num_organizations, sum(annual_meals_delivered)::BIGINT AS total_meals,
       round(favg(meals_per_dollar)::DECIMAL(28, 11), 3)::DOUBLE AS avg_meals_per_dollar,
       round(favg(composite_efficiency_score)::DECIMAL(28, 11), 4)::DOUBLE AS avg_efficiency_score,
       sum(population_served)::BIGINT AS total_population_served
FROM rated_partners GROUP BY org_type
