WITH listed AS (
    SELECT county,
           list({partner_id: partner_id, partner_name: partner_name,
                 efficiency_tier: efficiency_tier,
                 meals_text: format('{:,} meals/yr', annual_meals_delivered),
                 score_text: round(composite_efficiency_score::DECIMAL(28, 4), 2)::VARCHAR}
                ORDER BY partner_position) AS entries
    FROM county_leaders GROUP BY county
)
SELECT zip_code, county, risk_band, card_texts.* EXCLUDE (zip_code),
       35e-2 * poverty_rate AS poverty_contribution,
       25e-2 * unemployment_rate AS unemployment_contribution,
       25e-2 * food_desert_score AS desert_contribution,
       15e-2 * (100 - snap_participation_rate) AS snap_contribution,
       coalesce(entries, []) AS partners
FROM banded_zips JOIN card_texts USING (zip_code) LEFT JOIN listed USING (county)
