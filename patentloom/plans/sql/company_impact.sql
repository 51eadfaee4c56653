SELECT company_id, company_name AS name, count(DISTINCT patent_id) AS works, sum(citation_count)::BIGINT AS total,
       round(total / count(*) * 100) / 100 AS mean, max(citation_count) AS highest
FROM links WHERE citation_count > 0 AND company_name <> 'Unknown Company'
GROUP BY company_id, company_name
