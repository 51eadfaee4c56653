SELECT inventor_id, inventor_name, country, count(*) AS patents
FROM links WHERE inventor_name <> 'Unknown Inventor' GROUP BY ALL
