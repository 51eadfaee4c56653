SELECT year,
       max(patents) FILTER (series = 'ai') AS ai_patents,
       max(patents) FILTER (series = 'software') AS software_patents,
       max(total) FILTER (series = 'ai') AS total_computing,
       max(share_pct) FILTER (series = 'ai') AS ai_share_pct
FROM rivalry_series WHERE analysis = 'diag_ai_vs_software' GROUP BY year
