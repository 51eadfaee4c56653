SELECT year, max(projected) FILTER (series = 'us') AS projected_patents_us,
       max(projected) FILTER (series = 'cn') AS projected_patents_cn
FROM race_projections WHERE kind = 'impact' GROUP BY year
