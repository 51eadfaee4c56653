SELECT patent_id, inventor_id, company_id, title, year, inventor_name, country AS inventor_country, company_name
FROM links JOIN patents USING (patent_id, year)
