SELECT cpc_subclass, year,
       sum(if(country = 'US', 1 + coalesce(citation_count, 0), 0))::BIGINT AS us,
       sum(if(country = 'CN', 1 + coalesce(citation_count, 0), 0))::BIGINT AS cn
FROM links JOIN cpc_detail USING (patent_id) WHERE year BETWEEN 1995 AND 2022 GROUP BY ALL
