SELECT patent_id, cpc_subclass, cpc_section
FROM g_cpc_current
WHERE cpc_type = 'inventional'
  AND patent_id NOT IN (FROM missing_markers)
  AND cpc_section NOT IN (FROM missing_markers)
  AND cpc_subclass NOT IN (FROM missing_markers)
QUALIFY row_number() OVER (PARTITION BY patent_id, cpc_subclass ORDER BY line_no) = 1
