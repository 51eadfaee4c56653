SELECT (SELECT min(year) FROM geo_us_vs_china_overall WHERE cn_patents > us_patents) AS cn_crossover_year,
       round_even(r * 10000, 0) / 10000 AS korea_japan_correlation,
       CASE WHEN r < -0.7 THEN 'strong' WHEN r < -0.4 THEN 'moderate' ELSE 'weak' END AS strength
FROM (SELECT nullif(corr(jp_share_pct, kr_share_pct), 'NaN'::DOUBLE) AS r FROM geo_korea_vs_japan_h01l)
