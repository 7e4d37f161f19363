-- Efficiency measures of partners and of their reports, as exact fractions of whole numbers.
WITH figures AS (
    SELECT 'partner' AS kind, partner_id AS id, annual_meals_delivered::HUGEINT AS meals,
           nullif(annual_budget_usd, 0)::HUGEINT AS budget, population_served::HUGEINT AS people,
           round(geographic_reach_score * 1e9)::HUGEINT AS reach_billionths
    FROM partners
    UNION
    SELECT 'report', report_id, annual_meals_delivered, nullif(annual_budget_usd, 0),
           population_served, round(geographic_reach_score * 1e9)::HUGEINT
    FROM partner_reports
), fractions AS (
    SELECT *, 40000000000 * meals + 65 * budget * (200000 * people + 3 * reach_billionths) AS above,
           65000000 * budget AS below
    FROM figures
)
SELECT kind, id,
       sign(meals) * sign(budget) * ((2000 * abs(meals) + abs(budget)) // (2 * abs(budget))) / 1e3
           AS meals_per_dollar,
       sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))) / 1e4
           AS composite_efficiency_score,
       CASE WHEN composite_efficiency_score > 0.7 THEN 'Platinum'
            WHEN composite_efficiency_score > 0.5 THEN 'Gold'
            WHEN composite_efficiency_score > 0.3 THEN 'Silver'
            ELSE 'Bronze' END AS efficiency_tier
FROM fractions
