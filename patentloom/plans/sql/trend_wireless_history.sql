SELECT year, patents AS wireless_patents,
       round_even(avg(patents) OVER (ORDER BY year ROWS 2 PRECEDING), 0) AS rolling_3yr
FROM subclass_years WHERE cpc_subclass = 'H04W' AND year BETWEEN 1995 AND 2022
