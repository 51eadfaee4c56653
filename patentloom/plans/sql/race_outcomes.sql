SELECT *, trunc((1 - (challenger_r2 + incumbent_r2) / 2) * 10)::BIGINT AS margin,
       (crossover_year - margin) || ' to ' || (crossover_year + margin) AS crossover_range
FROM (
    SELECT kind, race, c.series, c.points, c.slope, c.r2 AS challenger_r2, i.r2 AS incumbent_r2,
           min(year) FILTER (c.projected > i.projected) AS crossover_year
    FROM race_projections c JOIN race_projections i USING (kind, race, year)
    WHERE i.series IN ('us', 'fossil') GROUP BY ALL
)
