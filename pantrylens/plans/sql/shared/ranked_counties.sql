SELECT *,
       rank() OVER (PARTITION BY year ORDER BY insecurity_rate DESC NULLS LAST) AS insecurity_rank
FROM insecurity
