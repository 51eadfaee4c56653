WITH grants AS (
    SELECT patent_id,
           CASE WHEN regexp_full_match(patent_date, '\d{4}-\d{2}-\d{2}')
                     AND patent_date BETWEEN '1677-09-22' AND '2262-04-11'
                THEN try_cast(patent_date AS DATE) END AS granted
    FROM g_patent
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
)
SELECT year, count(*) AS patents, median(waited) AS median_days, quantile_cont(waited, 0.9) AS p90_days,
       max(waited)::INTEGER AS max_days
FROM (SELECT year, granted - filing_date AS waited FROM patents JOIN grants USING (patent_id))
WHERE waited >= 0 AND year >= 1900
GROUP BY year
