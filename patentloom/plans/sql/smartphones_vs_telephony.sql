SELECT year,
       max(patents) FILTER (series = 'wireless') AS wireless_patents,
       max(patents) FILTER (series = 'telephony') AS telephony_patents
FROM rivalry_series WHERE analysis = 'diag_smartphones_vs_telephony' GROUP BY year
