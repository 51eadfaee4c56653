SELECT row_number() OVER (ORDER BY total DESC, company_id)::INTEGER AS position, name, works AS patent_count,
       total AS total_citations, mean AS avg_citations_per_patent, highest AS max_single_patent_citations
FROM company_impact QUALIFY position <= 10
