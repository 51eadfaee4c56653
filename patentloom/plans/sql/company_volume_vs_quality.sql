-- With a threshold of ten cited patents.
SELECT position, row_number() OVER (ORDER BY mean DESC, position)::INTEGER AS quality_position, name,
       works AS total_patents, mean AS avg_citations_per_patent, total AS total_citations, highest AS max_patent_citations
FROM (
    SELECT row_number() OVER (ORDER BY works DESC, company_id)::INTEGER AS position, *
    FROM company_impact WHERE works >= 10 QUALIFY position <= 20
)
