WITH cited AS (
    SELECT * FROM cpc JOIN patent_citations USING (patent_id)
), scores AS (
    SELECT cpc_section, company_id, count(*) AS patents, sum(citation_count)::BIGINT AS total_citations,
           total_citations / count(*) AS avg_citations, total_citations / any_value(mean) AS normalized_score
    FROM cited
    JOIN (SELECT DISTINCT patent_id, company_id FROM links WHERE company_name <> 'Unknown Company') USING (patent_id)
    JOIN (SELECT cpc_section, avg(citation_count) AS mean FROM cited GROUP BY ALL) USING (cpc_section)
    GROUP BY cpc_section, company_id
)
SELECT *, if(patents > median(patents) OVER section, 'High', 'Low') || ' Volume '
          || if(avg_citations > median(avg_citations) OVER section, 'High', 'Low') || ' Quality' AS quadrant
FROM scores WINDOW section AS (PARTITION BY cpc_section)
