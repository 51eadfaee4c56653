WITH yearly AS (
    SELECT company_id, year, sum(1 + coalesce(citation_count, 0))::DOUBLE AS impact
    FROM (SELECT DISTINCT company_id, company_name, patent_id, year, citation_count FROM links)
    WHERE company_name <> 'Unknown Company' AND year BETWEEN 1995 AND 2019 GROUP BY ALL
), training AS (
    SELECT company_id, 'linear' AS model, year, impact AS y, y AS scaled FROM yearly
    UNION ALL
    SELECT company_id, 'exponential', year, if(year >= 2010, impact, NULL) AS y, ln(y + 1) FROM yearly
), lines AS (
    SELECT *, regr_slope(scaled, year) OVER whole AS m, regr_intercept(scaled, year) OVER whole AS b,
           avg(y) OVER whole AS mean
    FROM training WINDOW whole AS (PARTITION BY company_id, model)
), models AS (
    SELECT company_id, model, count(y)::INTEGER AS points, max(m) AS gradient, max(b) AS height,
           if(min(y) < max(y),
              1 - sum((y - if(model = 'linear', m * year + b, exp(m * year + b) - 1)) ** 2) / sum((y - mean) ** 2),
              0) AS fit
    FROM lines GROUP BY company_id, model
)
SELECT company_id, model, points, if(points < 3 OR abs(gradient) < 1e-6, 0, gradient) AS slope,
       if(points < 3 OR abs(height) < 1e-6, 0, height) AS intercept, if(points < 3 OR abs(fit) < 1e-6, 0, fit) AS r2
FROM models
