SELECT partner_id, partner_name, county, efficiency_tier, annual_meals_delivered, meals_per_dollar,
       population_served, composite_efficiency_score
FROM rated_partners
