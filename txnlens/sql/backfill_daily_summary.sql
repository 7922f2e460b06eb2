SELECT * FROM daily WHERE summary_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
