SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY patents DESC, cpc_section)::INTEGER AS position,
       cpc_section, coalesce(label, cpc_section) AS cpc_label, patents
FROM cpc_growth_by_decade LEFT JOIN section_labels USING (cpc_section)
QUALIFY position <= 3
