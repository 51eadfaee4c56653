SELECT year,
       max(patents) FILTER (series = 'chemical_pharma') AS chemical_pharma_patents,
       max(patents) FILTER (series = 'genomics') AS genomics_patents,
       max(growth_pct) FILTER (series = 'chemical_pharma') AS pharma_growth,
       max(growth_pct) FILTER (series = 'genomics') AS genomics_growth
FROM rivalry_series WHERE analysis = 'guard_genomics_vs_pharma' GROUP BY year
