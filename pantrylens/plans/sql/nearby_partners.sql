SELECT zip_code, partner_position, partner_id, partner_name, efficiency_tier,
       annual_meals_delivered, composite_efficiency_score
FROM scored_zips JOIN county_leaders USING (county)
