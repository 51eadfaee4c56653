-- With a threshold of ten cited patents.
WITH profiles AS (
    SELECT country, count(DISTINCT patent_id) AS total_patents, sum(citation_count)::BIGINT AS total_citations,
           round(total_citations / count(*) * 100) / 100 AS avg_citations_per_patent, max(citation_count) AS max_citations
    FROM links WHERE country <> 'Unknown' AND citation_count > 0 AND year BETWEEN 1976 AND 2019 GROUP BY country
), largest AS (
    SELECT row_number() OVER (ORDER BY total_patents DESC, country)::INTEGER AS position, *
    FROM profiles WHERE total_patents >= 10 QUALIFY position <= 30
)
SELECT *, if(total_patents > median(total_patents) OVER (), 'High', 'Low') || ' Volume '
          || if(avg_citations_per_patent > median(avg_citations_per_patent) OVER (), 'High', 'Low') || ' Quality' AS quadrant
FROM largest
