SELECT d.analysis, d.series,
       first(s.year ORDER BY s.patents DESC, s.year) AS peak_year,
       min(s.year) FILTER (s.patents > r.patents) AS crossover_year,
       first(s.year ORDER BY factor DESC, s.year) FILTER (NOT isnan(factor)) AS inflection_year,
       round_even(avg(s.patents) FILTER (s.year BETWEEN periods[3] AND periods[4])
                  / nullif(avg(s.patents) FILTER (s.year BETWEEN periods[1] AND periods[2]), 0) * 100, 0) / 100 AS multiplier
FROM rivalry_definitions d
LEFT JOIN (
    SELECT *, lag(patents) OVER (PARTITION BY analysis, series ORDER BY year) AS earlier,
           if(earlier = 0 AND patents > 0, 'infinity'::DOUBLE, ratio) AS factor
    FROM rivalry_series
) s ON s.analysis = d.analysis AND s.series = d.series
LEFT JOIN rivalry_series r ON r.analysis = d.analysis AND r.series = d.rival AND r.year = s.year
GROUP BY ALL
