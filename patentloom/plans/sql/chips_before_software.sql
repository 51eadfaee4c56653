SELECT year,
       max(patents) FILTER (series = 'semiconductor') AS semiconductor_patents,
       max(patents) FILTER (series = 'computing') AS computing_patents,
       max(growth_pct) FILTER (series = 'semiconductor') AS semi_growth,
       max(growth_pct) FILTER (series = 'computing') AS comp_growth
FROM rivalry_series WHERE analysis = 'trend_chips_before_software' GROUP BY year
