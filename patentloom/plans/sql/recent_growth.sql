SELECT * FROM growth_rate ORDER BY year DESC LIMIT 5
