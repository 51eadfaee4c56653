SELECT company_id, year, patents,
       lag(patents) OVER (PARTITION BY company_id ORDER BY year) AS prev_year_patents,
       (patents - prev_year_patents) / prev_year_patents * 100 AS growth_pct,
       round_even(avg(patents) OVER (PARTITION BY company_id ORDER BY year ROWS 4 PRECEDING), 0) AS rolling_5yr_avg
FROM (
    SELECT company_id, year, count(DISTINCT patent_id) AS patents
    FROM links WHERE company_name <> 'Unknown Company' AND year IS NOT NULL GROUP BY ALL
)
