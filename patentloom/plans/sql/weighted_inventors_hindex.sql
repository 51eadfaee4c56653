WITH careers AS (
    SELECT inventor_id, inventor_name,
           list_filter(list(citation_count ORDER BY citation_count DESC), lambda cited, place: cited >= place) AS core
    FROM links WHERE citation_count > 0 AND inventor_name <> 'Unknown Inventor'
    GROUP BY inventor_id, inventor_name
)
SELECT row_number() OVER (ORDER BY len(core) DESC, inventor_id)::INTEGER AS position, inventor_name AS name,
       len(core)::INTEGER AS h_index, len(core) AS cited_patents, list_sum(core)::BIGINT AS total_citations,
       round(list_sum(core) / len(core) * 100) / 100 AS avg_citations
FROM careers QUALIFY position <= 10
