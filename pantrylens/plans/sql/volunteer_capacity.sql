SELECT partner_id, partner_name, volunteers, population_served,
       round(1e1 * population_served / nullif(volunteers, 0)) / 1e1 AS people_per_volunteer,
       annual_meals_delivered,
       round(annual_meals_delivered / nullif(volunteers, 0)) AS meals_per_volunteer, efficiency_tier
FROM rated_partners
