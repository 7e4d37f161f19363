SELECT ['Critical', 'High', 'Moderate', 'Low'][risk_quartile] AS quartile_label,
       risk_band AS band_label, coalesce(risk_label, 'Unlabelled') AS bin_label,
       count(*) AS zip_count
FROM quartered_zips JOIN banded_zips USING (zip_code) JOIN binned_zips USING (zip_code)
GROUP BY ALL
