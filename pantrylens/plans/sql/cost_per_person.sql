SELECT partner_id, partner_name, county, annual_budget_usd, population_served,
       round(1e2 * annual_budget_usd / nullif(population_served, 0)) / 1e2 AS cost_per_person,
       round(1e1 * annual_meals_delivered / nullif(population_served, 0)) / 1e1 AS meals_per_person,
       efficiency_tier
FROM rated_partners
