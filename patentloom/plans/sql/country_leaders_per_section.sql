SELECT country, cpc_section, patents,
       rank() OVER (PARTITION BY cpc_section ORDER BY patents DESC)::INTEGER AS rnk, label AS cpc_label
FROM (
    SELECT country, cpc_section, count(DISTINCT patent_id) AS patents
    FROM links JOIN cpc USING (patent_id) WHERE country <> 'Unknown' AND year BETWEEN 1976 AND 2022 GROUP BY ALL
)
LEFT JOIN section_labels USING (cpc_section)
QUALIFY rnk <= 3
