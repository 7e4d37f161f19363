SELECT this.county_name, this.year, this.insecurity_rate, earlier.insecurity_rate AS prev_year_rate,
       round((this.insecurity_rate - prev_year_rate)::DECIMAL(28, 9), 2)::DOUBLE AS yoy_change
FROM insecurity AS this
ASOF LEFT JOIN insecurity AS earlier
    ON this.county_name = earlier.county_name AND this.year > earlier.year
