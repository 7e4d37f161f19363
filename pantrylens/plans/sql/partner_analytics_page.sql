SELECT partner_id, partner_name, county, efficiency_tier, annual_meals_delivered, meals_per_dollar,
       population_served, composite_efficiency_score,
       row_number() OVER (ORDER BY composite_efficiency_score DESC NULLS LAST, partner_id)
           AS leaderboard_position,
       row_number() OVER (
           ORDER BY list_position(['Platinum', 'Gold', 'Silver', 'Bronze'], efficiency_tier),
                    partner_id
       ) AS chart_position
FROM rated_partners
