SELECT * FROM (
    SELECT year // 10 * 10 AS decade, company_name, count(*) AS patents
    FROM links WHERE year IS NOT NULL AND company_name <> 'Unknown Company' GROUP BY ALL
)
QUALIFY patents = max(patents) OVER (PARTITION BY decade)
