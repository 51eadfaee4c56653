WITH cells AS (
    SELECT 'patents' AS table_name, patent_id, if(year IS NULL, 2, 0) AS gaps, patent_id || title || abstract AS text
    FROM patents
    UNION ALL SELECT 'inventors', NULL, 0, inventor_id || name || country FROM inventors
    UNION ALL SELECT 'companies', NULL, 0, company_id || name FROM companies
    UNION ALL SELECT 'relationships', patent_id, 0, patent_id || inventor_id || company_id FROM relationships
    UNION ALL SELECT 'cpc', patent_id, 0, patent_id || cpc_section || cpc_type FROM cpc
    UNION ALL SELECT 'cpc_detail', patent_id, 0, patent_id || cpc_subclass || cpc_section FROM cpc_detail
    UNION ALL SELECT 'patent_citations', patent_id, 0, patent_id FROM patent_citations
)
SELECT table_name, count(text) AS row_count,
       count(patent_id) FILTER (patent_id NOT IN (SELECT patent_id FROM patents)) AS orphan_rows,
       coalesce(sum(gaps), 0)::BIGINT AS null_cells, coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM unnest(['patents', 'inventors', 'companies', 'relationships', 'cpc', 'cpc_detail', 'patent_citations'])
    AS names (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
