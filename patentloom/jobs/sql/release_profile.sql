SELECT *, coalesce(CASE table_name WHEN 'patents' THEN (SELECT sum(year) FROM patents)
                                   WHEN 'patent_citations' THEN (SELECT sum(citation_count) FROM patent_citations)
                   END, 0)::BIGINT AS number_sum
FROM warehouse_profile
