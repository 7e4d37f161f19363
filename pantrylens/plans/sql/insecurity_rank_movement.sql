WITH ranked AS (SELECT * FROM ranked_counties WHERE insecurity_rate IS NOT NULL)
SELECT this.county_name, this.year, this.insecurity_rate, this.insecurity_rank,
       earlier.insecurity_rank AS prev_year_rank,
       earlier.insecurity_rank - this.insecurity_rank AS places_worsened
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.county_name = this.county_name AND earlier.year = this.year - 1
