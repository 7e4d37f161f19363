SELECT zip_code,
       unnest(['Poverty Rate', 'Unemployment Rate', 'Food Desert Score', 'SNAP Gap']) AS factor,
       unnest([35e-2 * poverty_rate, 25e-2 * unemployment_rate, 25e-2 * food_desert_score,
               15e-2 * (100 - snap_participation_rate)]) AS contribution
FROM scored_zips
