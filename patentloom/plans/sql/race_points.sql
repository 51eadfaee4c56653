-- The yearly values of every race. Each fixed series also has one empty point, so that it is always modelled.
SELECT 'impact' AS kind, 'ai' AS race, unnest(['us', 'cn']) AS series, year, unnest([us_ai_impact, cn_ai_impact]) AS value
FROM (FROM ai_impact_history UNION ALL BY NAME SELECT NULL::INTEGER AS year)
UNION ALL
SELECT 'impact', 'energy', unnest(['fossil', 'renewable']), year, unnest([fossil_impact, renew_impact])
FROM (FROM energy_impact_history UNION ALL BY NAME SELECT NULL::INTEGER AS year)
UNION ALL
SELECT 'filings', 'ai', unnest(['us', 'cn']), year, unnest([us_ai_patents, cn_ai_patents])
FROM (FROM pred_ai_historical UNION ALL BY NAME SELECT NULL::INTEGER AS year)
UNION ALL
SELECT 'filings', 'energy', unnest(['fossil', 'renewable', 'solar']), year,
       unnest([fossil_patents, total_renewable_patents, solar_patents])
FROM (FROM pred_energy_historical UNION ALL BY NAME SELECT NULL::INTEGER AS year)
UNION ALL
SELECT 'subclass', cpc_subclass, unnest(['us', 'cn']), year, unnest([us, cn]) FROM subclass_impact
