WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY county_name ORDER BY year, month) AS place FROM labor
)
SELECT this.county_name, this.year, this.month, this.unemployment_rate,
       round((this.unemployment_rate - one.unemployment_rate)::DECIMAL(28, 9), 2)::DOUBLE
           AS mom_change,
       round((this.unemployment_rate - twelve.unemployment_rate)::DECIMAL(28, 9), 2)::DOUBLE
           AS yoy_change
FROM numbered AS this
LEFT JOIN numbered AS one ON one.county_name = this.county_name AND one.place = this.place - 1
LEFT JOIN numbered AS twelve
    ON twelve.county_name = this.county_name AND twelve.place = this.place - 12
