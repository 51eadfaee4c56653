SELECT *, round_even(cn_patents / total_patents * 100 * 100, 0) / 100 AS cn_share_pct,
       round_even(us_patents / total_patents * 100 * 100, 0) / 100 AS us_share_pct,
       round_even((cn_patents / nullif(lag(cn_patents) OVER (ORDER BY year), 0) - 1) * 100 * 100, 0) / 100 AS cn_growth_pct
FROM (
    SELECT year, count(DISTINCT patent_id) AS total_patents,
           count(*) FILTER (country = 'CN') AS cn_patents, count(*) FILTER (country = 'US') AS us_patents,
           count(*) FILTER (country = 'JP') AS jp_patents, count(*) FILTER (country = 'KR') AS kr_patents,
           count(*) FILTER (country = 'DE') AS de_patents
    FROM links WHERE year BETWEEN 1985 AND 2022 AND country IN ('CN', 'US', 'JP', 'KR', 'DE') GROUP BY year
)
