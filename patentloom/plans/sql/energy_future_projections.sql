SELECT year, max(projected) FILTER (series = 'fossil') AS projected_patents_fossil,
       max(projected) FILTER (series = 'renewable') AS projected_patents_renewable
FROM race_projections WHERE kind = 'impact' GROUP BY year
