SELECT CASE WHEN team = 1 THEN 'Solo' WHEN team <= 4 THEN 'Small Team (2-4)' ELSE 'Large Team (5+)' END AS inventor_type,
       count(*) AS patents,
       round(count(*) * 100 / (SELECT nullif(count(*), 0) FROM patents) * 100) / 100 AS share_pct
FROM (SELECT count(DISTINCT inventor_id) AS team FROM relationships GROUP BY patent_id)
GROUP BY inventor_type
