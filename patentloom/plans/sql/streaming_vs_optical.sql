SELECT year,
       max(patents) FILTER (series = 'optical_disc') AS optical_disc_patents,
       max(patents) FILTER (series = 'streaming') AS streaming_patents,
       max(growth_pct) FILTER (series = 'optical_disc') AS optical_growth,
       max(growth_pct) FILTER (series = 'streaming') AS streaming_growth
FROM rivalry_series WHERE analysis = 'media_streaming_vs_optical' GROUP BY year
