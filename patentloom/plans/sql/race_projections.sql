-- Every series of every race: its model, and its projection for each year of 2020 to 2035.
WITH training AS (
    SELECT kind, race, series, year, kind <> 'filings' AND series <> 'fossil' AS exponential,
           if(year BETWEEN if(exponential, 2010, 1995) AND 2019, value, NULL) AS y
    FROM race_points
), lines AS (
    SELECT *, regr_slope(if(exponential, ln(y + 1), y), year) OVER whole AS m,
           regr_intercept(if(exponential, ln(y + 1), y), year) OVER whole AS b, avg(y) OVER whole AS mean
    FROM training WINDOW whole AS (PARTITION BY kind, race, series)
), models AS (
    SELECT kind, race, series, exponential, count(y) AS points,
           if(points >= 3, max(m), 0) AS slope, if(points >= 3, max(b), 0) AS intercept,
           if(points >= 3 AND min(y) < max(y),
              1 - sum((y - if(exponential, exp(m * year + b) - 1, m * year + b)) ** 2) / sum((y - mean) ** 2), 0) AS fit
    FROM lines GROUP BY kind, race, series, exponential
)
SELECT *, round_even(fit * 10000, 0) / 10000 AS r2,
       if(exponential, exp(slope * year + intercept) - 1, slope * year + intercept) AS prediction,
       greatest(floor(round(prediction * 1e6) / 1e6), 0) AS projected
FROM (SELECT *, unnest(range(2020, 2036))::INTEGER AS year FROM models)
