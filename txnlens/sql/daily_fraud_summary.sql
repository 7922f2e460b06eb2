SELECT * FROM daily WHERE summary_date = DATE '2024-01-30'
