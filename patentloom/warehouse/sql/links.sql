-- Every link with what is known about its three ends; year and citation_count can be null.
SELECT patent_id, inventor_id, company_id, i.name AS inventor_name, country, c.name AS company_name,
       year, citation_count
FROM relationships
JOIN inventors i USING (inventor_id)
JOIN companies c USING (company_id)
LEFT JOIN patents USING (patent_id)
LEFT JOIN patent_citations USING (patent_id)
