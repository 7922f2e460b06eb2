SELECT * FROM zscores
