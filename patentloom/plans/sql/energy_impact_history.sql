SELECT year, sum(if(cpc_subclass = 'E21B', weight, 0))::BIGINT AS fossil_impact,
       sum(if(cpc_subclass IN ('H02S', 'F03D'), weight, 0))::BIGINT AS renew_impact
FROM (
    SELECT year, cpc_subclass, 1 + coalesce(citation_count, 0) AS weight
    FROM cpc_detail JOIN patents USING (patent_id) LEFT JOIN patent_citations USING (patent_id)
)
WHERE year BETWEEN 1995 AND 2022 GROUP BY year
