SELECT report, topic, event_year AS year, arg_max(label, event_id) AS label
FROM year_events
JOIN (
    VALUES ('country_report', 'china'),
           ('guard_report', 'fintech'), ('guard_report', 'genomics'), ('guard_report', 'ecommerce'),
           ('media_energy_report', 'media'), ('media_energy_report', 'energy'), ('media_energy_report', 'battery')
) AS topics (report, topic) USING (topic)
GROUP BY ALL
