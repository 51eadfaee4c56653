SELECT (FROM total_patents) AS total_patents, year AS peak_year, patents AS peak_year_patents,
       (SELECT name FROM top_inventors WHERE position = 1) AS top_inventor,
       (SELECT name FROM top_companies WHERE position = 1) AS top_company,
       (SELECT country FROM top_countries WHERE position = 1) AS top_country
FROM peak_filing_year
