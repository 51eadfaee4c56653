SELECT analysis, crossover_year FROM rivalry_figures
WHERE analysis LIKE 'diag%' AND series IN ('wireless', 'ev', 'clean_energy')
