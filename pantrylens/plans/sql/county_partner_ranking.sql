SELECT partner_id, partner_name, county, org_type, annual_meals_delivered, annual_budget_usd,
       meals_per_dollar, population_served, composite_efficiency_score, efficiency_tier,
       rank() OVER in_county AS efficiency_rank
FROM rated_partners WHERE county IS NOT NULL
WINDOW in_county AS (PARTITION BY county ORDER BY composite_efficiency_score DESC NULLS LAST)
