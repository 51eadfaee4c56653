WITH yearly AS (
    SELECT cpc_subclass, country, year, count(DISTINCT patent_id) AS n
    FROM links JOIN cpc_detail USING (patent_id) WHERE country <> 'Unknown' AND year BETWEEN 1995 AND 2019 GROUP BY ALL
), lines AS (
    SELECT cpc_subclass, country, regr_slope(n, year) AS m, regr_intercept(n, year) AS b, max(year) AS last_year
    FROM yearly GROUP BY ALL HAVING count(*) >= 2
)
SELECT cpc_subclass, country, year, greatest(floor(round((m * year + b) * 1e6) / 1e6), 0)::BIGINT AS forecast_patents,
       if(abs(m) < 1e-9, 0, m) AS slope
FROM (SELECT *, last_year + unnest([1, 2, 3, 4, 5]) AS year FROM lines)
