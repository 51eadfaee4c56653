WITH firsts AS (
    SELECT inventor_id, location_id, line_no,
           if(disambig_inventor_name_first NOT IN (FROM missing_markers), disambig_inventor_name_first, '') || ' '
           || if(disambig_inventor_name_last NOT IN (FROM missing_markers), disambig_inventor_name_last, '') AS padded
    FROM inventor_records
    QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) = 1
), places AS (
    SELECT location_id, disambig_country FROM g_location_disambiguated
    WHERE location_id NOT IN (FROM missing_markers)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1
)
SELECT inventor_id,
       coalesce(nullif(regexp_replace(padded, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), ''),
                'Unknown Inventor') AS name,
       if(disambig_country NOT IN (FROM missing_markers), disambig_country, 'Unknown') AS country,
       line_no
FROM firsts LEFT JOIN places USING (location_id)
