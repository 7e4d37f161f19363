SELECT county, risk_band, count(*) AS zip_count, count(*) - count(raw_risk_score) AS unscored_zips,
       coalesce(sum(total_pop), 0)::BIGINT AS population
FROM banded_zips WHERE county IS NOT NULL
GROUP BY county, risk_band
