SELECT * FROM location_merged
