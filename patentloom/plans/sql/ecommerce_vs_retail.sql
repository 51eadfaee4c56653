SELECT year,
       max(patents) FILTER (series = 'commerce') AS commerce_patents,
       max(patents) FILTER (series = 'drone') AS drone_patents,
       max(growth_pct) FILTER (series = 'commerce') AS commerce_growth,
       max(growth_pct) FILTER (series = 'drone') AS drone_growth
FROM rivalry_series WHERE analysis = 'guard_ecommerce_vs_retail' GROUP BY year
