SELECT * FROM g_assignee_disambiguated
WHERE patent_id NOT IN (FROM missing_markers) AND assignee_id NOT IN (FROM missing_markers)
