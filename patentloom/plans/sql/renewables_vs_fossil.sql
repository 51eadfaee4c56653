SELECT year,
       max(patents) FILTER (series = 'fossil_extraction') AS fossil_extraction_patents,
       max(patents) FILTER (series = 'solar') AS solar_patents,
       max(patents) FILTER (series = 'wind') AS wind_patents,
       max(patents) FILTER (series = 'total_renewable') AS total_renewable_patents,
       max(growth_pct) FILTER (series = 'fossil_extraction') AS fossil_growth,
       max(growth_pct) FILTER (series = 'solar') AS solar_growth,
       max(growth_pct) FILTER (series = 'wind') AS wind_growth,
       max(growth_pct) FILTER (series = 'total_renewable') AS renewable_growth
FROM rivalry_series WHERE analysis = 'energy_renewables_vs_fossil' GROUP BY year
