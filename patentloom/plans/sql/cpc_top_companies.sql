SELECT * FROM (
    SELECT cpc_section, company_name, count(DISTINCT patent_id) AS patents
    FROM links JOIN cpc USING (patent_id) WHERE company_name <> 'Unknown Company' GROUP BY ALL
)
QUALIFY patents = max(patents) OVER (PARTITION BY cpc_section)
