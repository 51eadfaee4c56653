WITH places AS (
    SELECT * FROM g_location_disambiguated
    WHERE location_id NOT IN (FROM missing_markers)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1
)
SELECT country AS career_country, disambig_country AS filing_country,
       count(DISTINCT inventor_id) AS inventors, count(DISTINCT (inventor_id, patent_id)) AS filings
FROM inventor_records JOIN places USING (location_id) JOIN inventors USING (inventor_id)
WHERE disambig_country NOT IN (FROM missing_markers)
  AND country <> 'Unknown' AND upper(disambig_country) <> upper(country)
GROUP BY ALL
