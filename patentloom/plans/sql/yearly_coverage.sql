SELECT year, count(*) AS patents,
       count(*) FILTER (patent_id IN (SELECT patent_id FROM relationships)) AS linked_patents,
       count(*) FILTER (patent_id IN (SELECT patent_id FROM cpc)) AS classified_patents,
       count(*) FILTER (patent_id IN (SELECT patent_id FROM patent_citations)) AS cited_patents
FROM patents WHERE year IS NOT NULL GROUP BY year
