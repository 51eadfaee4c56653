SELECT year, round(sum(kr) / count(kr) * 100) / 100 AS kr_avg_citations,
       round(sum(cn) / count(cn) * 100) / 100 AS cn_avg_citations, count(kr) AS kr_patents, count(cn) AS cn_patents
FROM (
    SELECT year, if(country = 'KR', citation_count, NULL) AS kr, if(country = 'CN', citation_count, NULL) AS cn
    FROM links JOIN cpc_detail USING (patent_id) WHERE cpc_section = 'H'
)
WHERE year BETWEEN 2010 AND 2022 AND coalesce(kr, cn) IS NOT NULL GROUP BY year
