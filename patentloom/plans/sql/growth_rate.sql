SELECT year, patents,
       lag(patents) OVER (ORDER BY year) AS prev_year_patents,
       round_even((patents - prev_year_patents) / prev_year_patents * 100 * 100, 0) / 100 AS growth_pct,
       round_even(avg(patents) OVER (ORDER BY year ROWS 4 PRECEDING), 0) AS rolling_5yr_avg
FROM patents_per_year
