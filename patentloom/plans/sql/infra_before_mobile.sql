SELECT year,
       max(patents) FILTER (series = 'transmission') AS transmission_patents,
       max(patents) FILTER (series = 'wireless') AS wireless_patents
FROM rivalry_series WHERE analysis = 'trend_infra_before_mobile' GROUP BY year
