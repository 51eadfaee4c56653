SELECT year, sum(if(cpc_subclass = 'E21B', patents, 0))::BIGINT AS fossil_patents,
       sum(if(cpc_subclass = 'H02S', patents, 0))::BIGINT AS solar_patents,
       sum(if(cpc_subclass = 'F03D', patents, 0))::BIGINT AS wind_patents,
       solar_patents + wind_patents AS total_renewable_patents
FROM subclass_years WHERE year BETWEEN 1995 AND 2022 AND cpc_subclass IN ('E21B', 'H02S', 'F03D') GROUP BY year
