SELECT * FROM masked
