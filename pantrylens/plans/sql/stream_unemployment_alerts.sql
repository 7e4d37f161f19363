SELECT release_id, county_name, release.year, release.month, released_at, release.unemployment_rate,
       avg(labor.unemployment_rate) AS baseline_rate,
       round((release.unemployment_rate - baseline_rate)::DECIMAL(28, 11), 6)::DOUBLE AS excess
FROM valid_releases AS release JOIN labor USING (county_name)
WHERE labor.year = release.year - 1
GROUP BY release_id, county_name, release.year, release.month, released_at,
         release.unemployment_rate
HAVING excess > 2
