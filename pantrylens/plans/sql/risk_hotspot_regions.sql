WITH RECURSIVE at_risk AS (
    SELECT *, (floor(latitude * 20) * 10000 + floor(longitude * 20))::BIGINT AS cell
    FROM placed_zips WHERE raw_risk_score >= 30
), edges AS (
    SELECT DISTINCT * FROM (SELECT cell, cell + unnest([-10000, -1, 1, 10000]) AS next FROM at_risk)
    WHERE next IN (SELECT cell FROM at_risk)
), reached (origin, cell) AS (
    SELECT cell, cell FROM at_risk WHERE cell NOT IN (SELECT cell FROM edges WHERE next < cell)
    UNION
    SELECT origin, next FROM reached JOIN edges USING (cell) WHERE next > origin
)
SELECT min(zip_code) AS hotspot_id, count(DISTINCT cell) AS cells, count(*) AS zip_count,
       count(DISTINCT county) AS counties, coalesce(sum(total_pop), 0)::BIGINT AS population,
       max(raw_risk_score) AS max_risk_score
FROM at_risk JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
GROUP BY region
