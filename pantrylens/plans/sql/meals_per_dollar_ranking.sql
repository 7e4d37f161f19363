SELECT partner_id, partner_name, county, org_type, annual_meals_delivered, annual_budget_usd,
       meals_per_dollar, rank() OVER by_ratio AS mpd_rank, efficiency_tier
FROM rated_partners
WINDOW by_ratio AS (ORDER BY annual_meals_delivered / nullif(annual_budget_usd, 0) DESC NULLS LAST)
