SELECT partner_id, annual_meals_delivered, annual_budget_usd, population_served,
       geographic_reach_score, composite_efficiency_score
FROM rated_partners
