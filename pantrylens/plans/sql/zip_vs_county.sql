SELECT zip_code, county, raw_risk_score, county_avg, delta FROM compared_zips
