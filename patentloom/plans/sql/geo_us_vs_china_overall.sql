SELECT year,
       count(*) FILTER (country = 'US') AS us_patents, count(*) FILTER (country = 'CN') AS cn_patents,
       count(*) FILTER (country = 'JP') AS jp_patents, count(*) FILTER (country = 'KR') AS kr_patents,
       count(*) FILTER (country = 'DE') AS de_patents, count(*) AS total,
       round_even(us_patents / total * 100 * 100, 0) / 100 AS us_share_pct,
       round_even(cn_patents / total * 100 * 100, 0) / 100 AS cn_share_pct
FROM links WHERE year BETWEEN 1990 AND 2022 AND country IN ('US', 'CN', 'JP', 'KR', 'DE') GROUP BY year
