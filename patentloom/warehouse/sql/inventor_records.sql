SELECT * FROM g_inventor_disambiguated
WHERE patent_id NOT IN (FROM missing_markers) AND inventor_id NOT IN (FROM missing_markers)
