WITH keyed AS (
    SELECT 'patents' AS table_name, patent_id NOT IN (FROM missing_markers) AS usable FROM g_patent
    UNION ALL
    SELECT unnest(['inventors', 'relationships']),
           patent_id NOT IN (FROM missing_markers) AND inventor_id NOT IN (FROM missing_markers)
    FROM g_inventor_disambiguated
    UNION ALL
    SELECT 'companies', patent_id NOT IN (FROM missing_markers) AND assignee_id NOT IN (FROM missing_markers)
    FROM g_assignee_disambiguated
    UNION ALL
    SELECT 'cpc', patent_id NOT IN (FROM missing_markers) AND cpc_section NOT IN (FROM missing_markers)
    FROM g_cpc_current
    UNION ALL
    SELECT 'cpc_detail', patent_id NOT IN (FROM missing_markers) AND cpc_section NOT IN (FROM missing_markers)
                         AND cpc_subclass NOT IN (FROM missing_markers)
    FROM g_cpc_current
)
SELECT table_name, coalesce(records, 0) AS source_rows, coalesce(keyless, 0) AS keyless_rows, row_count AS staged_rows
FROM warehouse_profile
LEFT JOIN (SELECT table_name, count(*) AS records, count(*) FILTER (usable IS NOT TRUE) AS keyless FROM keyed GROUP BY ALL)
    USING (table_name)
WHERE table_name <> 'patent_citations'
