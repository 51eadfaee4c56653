SELECT race, series, round_even(slope * 100, 0) / 100 AS slope, challenger_r2 AS r2, crossover_year,
       round_even((growth - 1) * 100 * 100, 0) / 100 AS growth_2015_2019_pct,
       round_even(ratio * 100, 0) / 100 AS multiplier
FROM race_outcomes
JOIN (
    SELECT kind, race, series,
           max(value) FILTER (year = 2019) / nullif(max(value) FILTER (year = 2015), 0) AS growth,
           avg(value) FILTER (year BETWEEN 2016 AND 2019)
           / nullif(avg(value) FILTER (year BETWEEN 2010 AND 2014), 0) AS ratio
    FROM race_points WHERE kind = 'filings' GROUP BY ALL
) USING (kind, race, series)
