SELECT 'table' AS kind, table_name AS name, NULL::INTEGER AS position, row_count AS produced FROM warehouse_profile
UNION ALL
SELECT 'analysis', * FROM (VALUES
    ('core', 1, 14), ('cpc', 2, 3), ('weighted', 3, 4), ('displacement', 4, 4), ('geopolitical', 5, 3),
    ('trends', 6, 4), ('country', 7, 4), ('company', 8, 4), ('fin', 9, 4), ('trend-other', 10, 3)
)
