SELECT 'volume_vs_quality' AS analysis, round_even(r * 10000, 0) / 10000 AS correlation,
       CASE WHEN r < -0.3 THEN 'negative' WHEN r > 0.3 THEN 'positive' ELSE 'weak' END AS strength
FROM (SELECT nullif(corr(total_patents, avg_citations_per_patent), 'NaN'::DOUBLE) AS r FROM company_volume_vs_quality)
UNION ALL
SELECT 'kr_vs_cn', round_even(r * 10000, 0) / 10000,
       CASE WHEN r < -0.5 THEN 'strong' WHEN r < -0.3 THEN 'moderate' ELSE 'weak' END
FROM (SELECT nullif(corr(cn_patents, kr_avg_citations), 'NaN'::DOUBLE) AS r FROM company_kr_vs_cn_citations)
