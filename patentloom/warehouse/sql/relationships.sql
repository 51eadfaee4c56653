SELECT DISTINCT patent_id, inventor_id, assignee_id AS company_id
FROM inventor_records JOIN assignee_records USING (patent_id)
