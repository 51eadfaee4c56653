SELECT count(n) AS total_cited_patents, sum(n)::BIGINT AS total_citations, avg(n) AS avg_citations,
       max(n) AS max_citations
FROM patent_citations AS cited (patent_id, n)
