SELECT county_name, year,
       35e-2 * poverty_rate + 25e-2 * unemployment_rate_annual + 25e-2 * food_desert_score
           + 15e-2 * (100 - snap_participation_rate) AS unrounded,
       round(unrounded::DECIMAL(28, 9), 2)::DOUBLE AS county_index
FROM census JOIN food_access USING (county_name, year)
