SELECT year,
       max(patents) FILTER (series = 'clean_energy') AS clean_energy_patents,
       max(patents) FILTER (series = 'fossil_fuel') AS fossil_fuel_patents
FROM rivalry_series WHERE analysis = 'diag_clean_vs_fossil' GROUP BY year
