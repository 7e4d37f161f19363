SELECT * FROM county_headlines
