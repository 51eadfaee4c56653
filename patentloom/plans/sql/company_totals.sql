SELECT company_id, company_name, count(*) AS patents FROM links WHERE company_name <> 'Unknown Company' GROUP BY ALL
