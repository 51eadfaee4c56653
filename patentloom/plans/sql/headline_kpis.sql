SELECT (FROM total_patents) AS total_patents,
       (SELECT year FROM peak_filing_year) AS peak_year, (SELECT patents FROM peak_filing_year) AS peak_year_patents,
       max(year) AS latest_year, arg_max(patents, year) AS latest_year_patents,
       arg_max(rolling_5yr_avg, year)::BIGINT AS latest_rolling_5yr_avg
FROM trend_window
