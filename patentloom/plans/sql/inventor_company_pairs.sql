SELECT row_number() OVER (
           ORDER BY shared_patents DESC, inventor_name, company_name, inventor_patents, company_patents
       )::INTEGER AS position, *
FROM (
    SELECT inventor_name, company_name, count(*) AS shared_patents,
           i.patents AS inventor_patents, c.patents AS company_patents
    FROM relationships JOIN inventor_totals i USING (inventor_id) JOIN company_totals c USING (company_id)
    GROUP BY ALL
)
QUALIFY position <= 10
