SELECT year,
       count(*) FILTER (country = 'US') AS us_ai_patents, count(*) FILTER (country = 'CN') AS cn_ai_patents,
       count(*) FILTER (country = 'KR') AS kr_ai_patents, count(*) FILTER (country = 'JP') AS jp_ai_patents,
       count(*) FILTER (country = 'DE') AS de_ai_patents, us_ai_patents + cn_ai_patents AS us_cn_total,
       round_even(us_ai_patents / nullif(us_cn_total, 0) * 100 * 100, 0) / 100 AS us_share_pct,
       round_even(cn_ai_patents / nullif(us_cn_total, 0) * 100 * 100, 0) / 100 AS cn_share_pct
FROM links JOIN cpc_detail USING (patent_id)
WHERE cpc_subclass = 'G06N' AND year BETWEEN 1995 AND 2022 AND country IN ('US', 'CN', 'KR', 'JP', 'DE')
GROUP BY year
