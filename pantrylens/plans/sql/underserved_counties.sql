WITH need AS (
    SELECT county, count(*) AS critical_zips,
           coalesce(sum(total_pop), 0)::BIGINT AS critical_population
    FROM quartered_zips WHERE risk_quartile = 1 AND county IS NOT NULL GROUP BY county
)
SELECT county, critical_zips, critical_population, count(partner_id) AS partner_count,
       count(*) FILTER (composite_efficiency_score > 0.5) AS strong_partners,
       strong_partners = 0 AS underserved,
       rank() OVER (ORDER BY critical_population DESC) AS need_rank
FROM need LEFT JOIN rated_partners USING (county)
GROUP BY county, critical_zips, critical_population
