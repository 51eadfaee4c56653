SELECT analysis, series,
       unnest(['peak_year', 'crossover_year', 'inflection_year', 'multiplier']) AS metric,
       unnest([peak_year, crossover_year, inflection_year, multiplier]) AS value
FROM rivalry_figures
