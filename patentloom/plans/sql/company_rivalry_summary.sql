SELECT *, if(late_avg > early_avg, 'IMPROVED', 'DECLINED') AS direction
FROM (
    SELECT 'Velquorin Machines Corporation' AS company, first(year ORDER BY a_patents DESC, year) AS peak_year,
           avg(a_avg_citations) FILTER (year BETWEEN 1990 AND 2000) AS early_avg,
           avg(a_avg_citations) FILTER (year BETWEEN 2015 AND 2019) AS late_avg
    FROM company_rivalry
    UNION ALL
    SELECT 'TAZUMIRO DEVICES CO., LTD.', first(year ORDER BY b_patents DESC, year),
           avg(b_avg_citations) FILTER (year BETWEEN 1990 AND 2000),
           avg(b_avg_citations) FILTER (year BETWEEN 2015 AND 2019)
    FROM company_rivalry
)
