SELECT * EXCLUDE (peak_year) FROM rivalry_figures WHERE analysis LIKE 'guard%'
