SELECT row_number() OVER (ORDER BY patents DESC, country, inventor_id)::INTEGER AS position,
       country, inventor_name, patents
FROM (SELECT * FROM inventor_totals QUALIFY patents = max(patents) OVER (PARTITION BY country))
QUALIFY position <= 20
