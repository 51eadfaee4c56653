SELECT year,
       max(patents) FILTER (series = 'oil_extraction') AS oil_extraction_patents,
       max(patents) FILTER (series = 'battery') AS battery_patents,
       max(growth_pct) FILTER (series = 'oil_extraction') AS oil_growth,
       max(growth_pct) FILTER (series = 'battery') AS battery_growth
FROM rivalry_series WHERE analysis = 'energy_battery_vs_oil' GROUP BY year
