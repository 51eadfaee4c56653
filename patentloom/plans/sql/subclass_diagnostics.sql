SELECT cpc_subclass, sum(n)::BIGINT AS patents,
       first(year ORDER BY n DESC, year) AS peak_year, max(n) AS peak_patents,
       first(year ORDER BY ratio DESC, year) FILTER (ratio IS NOT NULL) AS inflection_year,
       avg(n) FILTER (year BETWEEN 2016 AND 2020) / avg(n) FILTER (year BETWEEN 2010 AND 2014) AS multiplier
FROM (
    SELECT cpc_subclass, year, patents AS n, n / lag(n) OVER (PARTITION BY cpc_subclass ORDER BY year) AS ratio
    FROM subclass_years WHERE year BETWEEN 1995 AND 2022
)
GROUP BY cpc_subclass
