WITH deviations AS (
    SELECT *, round((unemployment_rate - avg(unemployment_rate) OVER last_year)::DECIMAL(28, 11), 6)
               AS deviation
    FROM measured_months
    WINDOW last_year AS (PARTITION BY county_name ORDER BY month_number ROWS 11 PRECEDING)
), spikes AS (
    SELECT * FROM deviations WHERE deviation > 2
), starts AS (
    SELECT * FROM spikes
    WHERE (county_name, month_number - 1) NOT IN (SELECT (county_name, month_number) FROM spikes)
)
SELECT county_name, starts.year AS start_year, starts.month AS start_month, count(*) AS months,
       max(spikes.unemployment_rate) AS peak_rate, max(spikes.deviation)::DOUBLE AS peak_deviation
FROM spikes ASOF JOIN starts USING (county_name, month_number)
GROUP BY ALL
