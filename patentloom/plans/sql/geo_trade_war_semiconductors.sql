SELECT year,
       count(*) FILTER (country = 'US') AS us_h01l, count(*) FILTER (country = 'CN') AS cn_h01l,
       count(*) FILTER (country = 'KR') AS kr_h01l, count(*) FILTER (country = 'TW') AS tw_h01l,
       count(*) FILTER (country = 'JP') AS jp_h01l
FROM links JOIN cpc_detail USING (patent_id)
WHERE cpc_subclass = 'H01L' AND year BETWEEN 2010 AND 2022 AND country IN ('US', 'CN', 'KR', 'TW', 'JP')
GROUP BY year
