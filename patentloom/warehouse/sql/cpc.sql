SELECT DISTINCT patent_id, cpc_section, cpc_type
FROM g_cpc_current
WHERE cpc_type = 'inventional'
  AND patent_id NOT IN (FROM missing_markers)
  AND cpc_section NOT IN (FROM missing_markers)
