SELECT first(year ORDER BY patents DESC, year) AS year, max(patents) AS patents FROM patents_per_year
