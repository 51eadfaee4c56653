SELECT year, max(projected_patents) FILTER (series = 'fossil') AS fossil_projected,
       max(projected_patents) FILTER (series = 'renewable') AS renewable_projected
FROM linear_race_projections GROUP BY year
