SELECT *, round_even(post_mean / nullif(pre_mean, 0) * 100, 0) / 100 AS multiplier
FROM (
    SELECT 'wto' AS policy, avg(cn_patents) FILTER (year BETWEEN 1995 AND 2000) AS pre_mean,
           avg(cn_patents) FILTER (year BETWEEN 2002 AND 2007) AS post_mean
    FROM country_china_growth
    UNION ALL
    SELECT 'mic', avg(cn_patents) FILTER (year BETWEEN 2010 AND 2014), avg(cn_patents) FILTER (year BETWEEN 2016 AND 2020)
    FROM country_china_growth
)
