WITH trended AS (
    SELECT this.county_name, this.year, this.month, this.unemployment_rate,
           if(count(*) = 13,
              sum(near.unemployment_rate
                  / if(abs(near.month_number - this.month_number) = 6, 24, 12)), NULL) AS trend
    FROM measured_months AS this
    JOIN measured_months AS near
        ON near.county_name = this.county_name AND abs(near.month_number - this.month_number) <= 6
    GROUP BY 1, 2, 3, 4
), effects AS (
    SELECT county_name, month, median(unemployment_rate - trend) AS effect FROM trended GROUP BY ALL
), swings AS (
    SELECT county_name, month,
           if(count(effect) OVER county = 12, effect - avg(effect) OVER county, NULL) AS seasonal
    FROM effects
    WINDOW county AS (PARTITION BY county_name)
)
SELECT trended.*, seasonal, unemployment_rate - seasonal AS adjusted_rate
FROM trended JOIN swings USING (county_name, month)
