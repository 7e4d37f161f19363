SELECT row_number() OVER (
           ORDER BY listed_at, partner_name NULLS FIRST, county NULLS FIRST, org_type NULLS FIRST
       ) AS partner_id, *
FROM (SELECT DISTINCT * FROM partner_roster)
