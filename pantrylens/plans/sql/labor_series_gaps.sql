SELECT this.county_name, if(this.month = 12, this.year + 1, this.year) AS start_year,
       this.month % 12 + 1 AS start_month,
       later.month_number - this.month_number - 1 AS months_missing
FROM measured_months AS this
ASOF JOIN measured_months AS later
    ON this.county_name = later.county_name AND this.month_number < later.month_number
WHERE months_missing > 0
