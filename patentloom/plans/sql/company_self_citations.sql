WITH holdings AS (
    SELECT DISTINCT patent_id, assignee_id AS company_id FROM assignee_records
)
SELECT cited.company_id, name, count(*) AS citations, count(citing.patent_id) AS self_citations,
       round_even(self_citations / citations * 100 * 100, 0) / 100 AS self_share_pct
FROM g_us_patent_citation record
JOIN holdings cited ON cited.patent_id = record.citation_patent_id
JOIN companies ON companies.company_id = cited.company_id
LEFT JOIN holdings citing ON citing.patent_id = record.patent_id AND citing.company_id = cited.company_id
WHERE name <> 'Unknown Company'
GROUP BY cited.company_id, name
