WITH titles AS (
    SELECT * FROM g_patent
    WHERE patent_id NOT IN (FROM missing_markers)
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
), abstracts AS (
    SELECT * FROM g_patent_abstract QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
), filings AS (
    SELECT patent_id,
           CASE WHEN regexp_full_match(filing_date, '\d{4}-\d{2}-\d{2}')
                     AND filing_date BETWEEN '1677-09-22' AND '2262-04-11'
                THEN try_cast(filing_date AS DATE) END AS filed
    FROM g_application
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
)
SELECT patent_id,
       if(patent_title NOT IN (FROM missing_markers), patent_title, 'No Title') AS title,
       if(patent_abstract NOT IN (FROM missing_markers), patent_abstract, 'No Abstract') AS abstract,
       filed AS filing_date,
       year(filed)::INTEGER AS year
FROM titles LEFT JOIN abstracts USING (patent_id) LEFT JOIN filings USING (patent_id)
