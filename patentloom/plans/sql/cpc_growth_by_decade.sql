SELECT cpc_section, year // 10 * 10 AS decade, count(*) AS patents
FROM cpc JOIN patents USING (patent_id) WHERE year >= 1900 GROUP BY ALL
