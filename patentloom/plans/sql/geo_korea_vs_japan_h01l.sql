SELECT year, count(*) FILTER (country = 'JP') AS jp_h01l, count(*) FILTER (country = 'KR') AS kr_h01l,
       count(DISTINCT patent_id) AS total_h01l,
       round_even(jp_h01l / total_h01l * 100 * 100, 0) / 100 AS jp_share_pct,
       round_even(kr_h01l / total_h01l * 100 * 100, 0) / 100 AS kr_share_pct
FROM links JOIN cpc_detail USING (patent_id)
WHERE cpc_subclass = 'H01L' AND year BETWEEN 1985 AND 2022 AND country IN ('JP', 'KR')
GROUP BY year
