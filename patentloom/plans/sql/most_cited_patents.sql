SELECT row_number() OVER (ORDER BY citation_count DESC, patent_id)::INTEGER AS position, patent_id, citation_count, title
FROM patent_citations LEFT JOIN patents USING (patent_id)
QUALIFY position <= 10
