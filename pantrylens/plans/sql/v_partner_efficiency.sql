SELECT partner_id, partner_name, county, org_type, annual_meals_delivered, annual_budget_usd,
       meals_per_dollar, population_served, geographic_reach_score, composite_efficiency_score,
       efficiency_tier
FROM rated_partners
