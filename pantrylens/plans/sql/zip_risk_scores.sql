SELECT zip_code, county, raw_risk_score, risk_band FROM banded_zips
