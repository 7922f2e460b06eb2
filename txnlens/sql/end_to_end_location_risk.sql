SELECT * FROM location_risk
