SELECT row_number() OVER (ORDER BY patents DESC, cpc_subclass, cpc_section)::INTEGER AS position, *
FROM (SELECT cpc_subclass, cpc_section, count(*) AS patents FROM cpc_detail GROUP BY ALL)
QUALIFY position <= 20
