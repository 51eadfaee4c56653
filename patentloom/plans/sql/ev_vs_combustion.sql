SELECT year,
       max(patents) FILTER (series = 'ev') AS ev_patents,
       max(patents) FILTER (series = 'combustion') AS combustion_patents
FROM rivalry_series WHERE analysis = 'diag_ev_vs_combustion' GROUP BY year
