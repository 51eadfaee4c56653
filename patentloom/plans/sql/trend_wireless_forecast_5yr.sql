SELECT year, greatest(floor(round((slope * year + intercept) * 1e6) / 1e6), 0)::BIGINT AS forecast_patents,
       'forecast' AS type
FROM (SELECT *, last_year + unnest([1, 2, 3, 4, 5]) AS year FROM wireless_line)
