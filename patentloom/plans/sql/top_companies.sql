SELECT row_number() OVER (ORDER BY patents DESC, company_id)::INTEGER AS position, company_name AS name, patents
FROM company_totals QUALIFY position <= 10
