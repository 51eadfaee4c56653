-- For the two rivals of the sample corpus.
SELECT year, count(a) AS a_patents, count(b) AS b_patents,
       round(sum(a) / count(a) * 100) / 100 AS a_avg_citations, round(sum(b) / count(b) * 100) / 100 AS b_avg_citations
FROM (
    SELECT year, if(company_name = 'Velquorin Machines Corporation', citation_count, NULL) AS a,
           if(company_name = 'TAZUMIRO DEVICES CO., LTD.', citation_count, NULL) AS b
    FROM links
)
WHERE year BETWEEN 1990 AND 2022 AND coalesce(a, b) IS NOT NULL GROUP BY year
