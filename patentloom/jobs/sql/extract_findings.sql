WITH raw (extract_name, line_no, patent_id, id, needed, also_needed, a, b, place) AS (
    SELECT 'g_patent', line_no, patent_id, patent_id, '-', '-', patent_title, NULL, NULL FROM g_patent
    UNION ALL
    SELECT 'g_patent_abstract', line_no, patent_id, patent_id, '-', '-', patent_abstract, NULL, NULL
    FROM g_patent_abstract
    UNION ALL
    SELECT 'g_application', line_no, patent_id, patent_id, '-', '-', filing_date, NULL, NULL FROM g_application
    UNION ALL
    SELECT 'g_location_disambiguated', line_no, NULL, location_id, '-', '-', disambig_country, NULL, NULL
    FROM g_location_disambiguated
    UNION ALL
    SELECT 'g_assignee_disambiguated', line_no, patent_id, assignee_id, patent_id, '-',
           disambig_assignee_organization, NULL, NULL
    FROM g_assignee_disambiguated
    UNION ALL
    SELECT 'g_inventor_disambiguated', line_no, patent_id, inventor_id, patent_id, '-',
           disambig_inventor_name_first, disambig_inventor_name_last, location_id
    FROM g_inventor_disambiguated
    UNION ALL
    SELECT 'g_cpc_current', line_no, patent_id, patent_id, cpc_section, cpc_subclass, NULL, NULL, NULL
    FROM g_cpc_current
    UNION ALL
    SELECT 'g_us_patent_citation', NULL, patent_id, citation_patent_id, '-', '-', NULL, NULL, NULL
    FROM g_us_patent_citation
), cleaned AS (
    SELECT line_no,
           CASE WHEN NOT list_contains((SELECT list(#1) FROM missing_markers), COLUMNS(* EXCLUDE line_no))
                THEN COLUMNS(* EXCLUDE line_no) END
    FROM raw
), checked AS (
    SELECT *, id || needed || also_needed IS NULL AS keyless,
           first([a, b]) OVER (PARTITION BY extract_name, id, keyless ORDER BY line_no) AS winner
    FROM cleaned
), flagged AS (
    SELECT extract_name, line_no, patent_id, unnest(if(keyless, ['missing_key'], [
        if(patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents), 'orphan', NULL),
        if(extract_name != 'g_application' OR regexp_full_match(a, '\d{4}-\d{2}-\d{2}')
           AND a BETWEEN '1677-09-22' AND '2262-04-11' AND try_cast(a AS DATE) IS NOT NULL, NULL, 'bad_date'),
        if(place IS NOT NULL AND place NOT IN (SELECT coalesce(location_id, '') FROM g_location_disambiguated),
           'unlisted_location', NULL),
        if([a, b] IS DISTINCT FROM winner, 'overruled', NULL)
    ])) AS problem
    FROM checked
)
SELECT * FROM flagged WHERE problem IS NOT NULL
