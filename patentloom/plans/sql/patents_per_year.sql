SELECT year, count(*) AS patents FROM patents WHERE year IS NOT NULL GROUP BY year
