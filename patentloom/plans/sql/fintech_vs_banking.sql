SELECT year,
       max(patents) FILTER (series = 'traditional_banking') AS traditional_banking_patents,
       max(patents) FILTER (series = 'digital_finance') AS digital_finance_patents,
       max(growth_pct) FILTER (series = 'traditional_banking') AS banking_growth,
       max(growth_pct) FILTER (series = 'digital_finance') AS digital_growth
FROM rivalry_series WHERE analysis = 'guard_fintech_vs_banking' GROUP BY year
