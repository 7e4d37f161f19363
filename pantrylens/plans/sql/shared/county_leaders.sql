SELECT *, row_number() OVER (
           PARTITION BY county ORDER BY composite_efficiency_score DESC NULLS LAST, partner_id
       ) AS partner_position
FROM rated_partners
QUALIFY partner_position <= 3
