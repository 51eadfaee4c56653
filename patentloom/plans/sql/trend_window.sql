SELECT * FROM growth_rate WHERE year >= 1900
