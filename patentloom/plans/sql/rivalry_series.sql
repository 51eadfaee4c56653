SELECT *, patents / nullif(lag(patents) OVER (PARTITION BY analysis, series ORDER BY year), 0) AS ratio,
       if(analysis LIKE 'trend%',
          round_even((ratio - 1) * 10000, 0) / 10000 * 100,
          round_even((ratio - 1) * 100 * 100, 0) / 100) AS growth_pct,
       round_even(patents / total * 100 * 100, 0) / 100 AS share_pct
FROM (
    SELECT *, sum(patents) OVER (PARTITION BY analysis, year)::BIGINT AS total
    FROM (
        SELECT analysis, series, year, sum(if(regexp_full_match(cpc_subclass, pattern), patents, 0))::BIGINT AS patents
        FROM rivalry_definitions JOIN subclass_years ON year BETWEEN first_year AND 2022
        GROUP BY ALL
    )
)
WHERE total > 0
