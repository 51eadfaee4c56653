SELECT year, max(projected_patents) FILTER (series = 'us') AS us_projected,
       max(projected_patents) FILTER (series = 'cn') AS cn_projected
FROM linear_race_projections GROUP BY year
