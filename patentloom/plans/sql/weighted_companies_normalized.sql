WITH means AS (
    SELECT cpc_section, sum(citation_count) / count(*) AS mean
    FROM cpc_detail JOIN patent_citations USING (patent_id) GROUP BY ALL
), sums AS (
    SELECT company_name, cpc_section, count(DISTINCT patent_id) AS works, sum(citation_count)::BIGINT AS total
    FROM links JOIN cpc_detail USING (patent_id)
    WHERE citation_count > 0 AND company_name <> 'Unknown Company' GROUP BY ALL
)
SELECT company_name, cpc_section, works AS company_patents_in_section, total AS company_citations_in_section,
       round(mean * 100) / 100 AS field_avg_citations, round(total / mean * 100) / 100 AS normalized_score
FROM sums JOIN means USING (cpc_section)
QUALIFY normalized_score = max(normalized_score) OVER (PARTITION BY cpc_section)
