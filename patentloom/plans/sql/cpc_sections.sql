SELECT cpc_section, count(*) AS patents FROM cpc GROUP BY ALL
