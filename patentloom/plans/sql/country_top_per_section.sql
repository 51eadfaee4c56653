SELECT * EXCLUDE (rnk) FROM country_leaders_per_section WHERE rnk = 1
