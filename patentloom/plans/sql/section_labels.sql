-- Short names of the classification's sections.
SELECT * FROM (VALUES
    ('A', 'Human Necessities'), ('B', 'Operations & Transport'), ('C', 'Chemistry & Metallurgy'),
    ('D', 'Textiles & Paper'), ('E', 'Fixed Constructions'), ('F', 'Mechanical Engineering'),
    ('G', 'Physics'), ('H', 'Electricity'), ('Y', 'New Technologies')
) AS names (cpc_section, label)
