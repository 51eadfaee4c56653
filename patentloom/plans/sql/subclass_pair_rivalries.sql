WITH counts AS (
    SELECT * FROM subclass_years WHERE year BETWEEN 1990 AND 2022
), pairs AS (
    SELECT a.cpc_subclass AS subclass_a, b.cpc_subclass AS subclass_b, unnest(range(1990, 2023))::INTEGER AS year
    FROM (SELECT DISTINCT cpc_subclass FROM counts) a
    JOIN (SELECT DISTINCT cpc_subclass FROM counts) b ON a.cpc_subclass < b.cpc_subclass
), aligned AS (
    SELECT pairs.*, coalesce(x.patents, 0) AS a, coalesce(y.patents, 0) AS b
    FROM pairs
    LEFT JOIN counts x ON x.cpc_subclass = subclass_a AND x.year = pairs.year
    LEFT JOIN counts y ON y.cpc_subclass = subclass_b AND y.year = pairs.year
)
SELECT subclass_a, subclass_b, count(*)::INTEGER AS years,
       min(year) FILTER (a > b) AS a_leads_year, min(year) FILTER (b > a) AS b_leads_year,
       first(year ORDER BY b DESC, year) - first(year ORDER BY a DESC, year) AS peak_lag,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN if(abs(corr(a, b)) < 1e-9, 0, corr(a, b)) END AS correlation
FROM aligned WHERE a + b > 0 GROUP BY ALL
