SELECT analysis, series, year, patents, share_pct FROM rivalry_series WHERE analysis LIKE 'diag%'
