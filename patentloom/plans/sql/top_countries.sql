SELECT row_number() OVER (ORDER BY n DESC, country)::INTEGER AS position, country, n AS patents,
       round(n / (SELECT nullif(count(*), 0) FROM patents) * 10000) / 10000 AS share
FROM (SELECT country, count(DISTINCT patent_id) AS n FROM links WHERE country <> 'Unknown' GROUP BY country)
QUALIFY position <= 10
