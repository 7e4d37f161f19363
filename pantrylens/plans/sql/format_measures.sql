SELECT partner_id, annual_meals_delivered, composite_efficiency_score,
       format('{:,} meals/yr', annual_meals_delivered) AS annual_meals_delivered_text,
       round(composite_efficiency_score::DECIMAL(28, 4), 2)::VARCHAR
           AS composite_efficiency_score_text
FROM rated_partners
