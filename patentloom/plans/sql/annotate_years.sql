SELECT topic, year, patents, coalesce(event, '') AS event
FROM subclass_years
JOIN (VALUES ('wireless', 'H04W'), ('fintech', 'H04L'), ('battery', 'H01M')) AS topics (topic, cpc_subclass)
    USING (cpc_subclass)
LEFT JOIN (SELECT topic, event_year AS year, arg_max(label, event_id) AS event FROM year_events GROUP BY ALL)
    USING (topic, year)
WHERE year BETWEEN 1995 AND 2022
  AND (topic = 'wireless' OR year IN (1995, 2000, 2005, if(topic = 'fintech', 2009, 2010), 2012, 2015, 2018, 2020, 2022))
