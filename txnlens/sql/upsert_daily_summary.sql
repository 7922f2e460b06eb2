SELECT * FROM daily_merged
