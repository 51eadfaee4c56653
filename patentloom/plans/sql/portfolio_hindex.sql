WITH portfolios AS (
    SELECT 'inventor' AS kind, inventor_id AS entity, patent_id, coalesce(citation_count, 0) AS cited
    FROM links WHERE inventor_name <> 'Unknown Inventor'
    UNION
    SELECT 'company', company_id, patent_id, coalesce(citation_count, 0) FROM links WHERE company_name <> 'Unknown Company'
    UNION
    SELECT 'country', country, patent_id, coalesce(citation_count, 0) FROM links WHERE country <> 'Unknown'
)
SELECT kind, entity, count(*) AS patents, sum(cited)::BIGINT AS total_citations,
       count(*) FILTER (cited >= place)::INTEGER AS h_index
FROM (SELECT *, row_number() OVER (PARTITION BY kind, entity ORDER BY cited DESC) AS place FROM portfolios)
GROUP BY ALL
