WITH homes AS (
    SELECT DISTINCT patent_id, country, year FROM links WHERE country <> 'Unknown'
), flows AS (
    SELECT citing.year, citing.country AS citing_country, cited.country AS cited_country,
           count(*) AS citations, count(DISTINCT cited.patent_id) AS cited_patents
    FROM g_us_patent_citation record
    JOIN homes citing ON citing.patent_id = record.patent_id
    JOIN homes cited ON cited.patent_id = record.citation_patent_id
    WHERE citing.year IS NOT NULL
    GROUP BY ALL
)
SELECT *, citations / sum(citations) OVER (PARTITION BY year, citing_country) * 100 AS share_pct FROM flows
