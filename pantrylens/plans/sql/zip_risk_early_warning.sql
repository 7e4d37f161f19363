WITH newest AS (
    SELECT * FROM standing_releases
    QUALIFY row_number() OVER (PARTITION BY county_name ORDER BY year DESC, month DESC) = 1
), changes AS (
    SELECT newest.county_name AS county,
           round((newest.unemployment_rate - labor.unemployment_rate)::DECIMAL(28, 9), 2) AS change
    FROM newest JOIN labor ON labor.county_name = newest.county_name
        AND labor.year = newest.year - 1 AND labor.month = newest.month
)
SELECT zip_code, county, change::DOUBLE AS unemployment_change, raw_risk_score,
       round(0.35 * poverty_rate::DECIMAL(28, 9)
             + 0.25 * (unemployment_rate::DECIMAL(28, 9) + change)
             + 0.25 * food_desert_score::DECIMAL(28, 9)
             + 0.15 * (100 - snap_participation_rate::DECIMAL(28, 9)), 2)::DOUBLE
           AS current_risk_score,
       risk_band,
       CASE WHEN current_risk_score >= 70 THEN 'Critical'
            WHEN current_risk_score >= 50 THEN 'High'
            WHEN current_risk_score >= 30 THEN 'Moderate'
            ELSE 'Low' END AS current_band,
       current_band <> risk_band AND (current_risk_score > raw_risk_score) IS TRUE AS warning
FROM banded_zips LEFT JOIN changes USING (county)
