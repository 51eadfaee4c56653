SELECT analysis, series, year, patents, growth_pct FROM rivalry_series WHERE analysis LIKE 'guard%'
