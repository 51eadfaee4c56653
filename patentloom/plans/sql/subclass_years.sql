SELECT cpc_subclass, year, count(*) AS patents
FROM cpc_detail JOIN patents USING (patent_id) WHERE year IS NOT NULL GROUP BY ALL
