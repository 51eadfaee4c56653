SELECT citation_patent_id AS patent_id, count(*) AS citation_count
FROM g_us_patent_citation
WHERE citation_patent_id NOT IN (FROM missing_markers)
GROUP BY citation_patent_id
