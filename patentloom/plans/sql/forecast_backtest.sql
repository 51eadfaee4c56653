WITH lines AS (
    SELECT cpc_subclass, regr_slope(patents, year) AS m, regr_intercept(patents, year) AS b,
           regr_slope(ln(patents + 1), year) AS log_m, regr_intercept(ln(patents + 1), year) AS log_b
    FROM subclass_years WHERE year BETWEEN 2005 AND 2014 GROUP BY ALL HAVING count(*) >= 3
)
SELECT cpc_subclass, count(*)::INTEGER AS test_years,
       avg(abs(patents - greatest(floor(round((m * year + b) * 1e6) / 1e6), 0))) AS linear_mae,
       avg(abs(patents - greatest(floor(round((exp(log_m * year + log_b) - 1) * 1e6) / 1e6), 0))) AS exponential_mae,
       if(exponential_mae < linear_mae, 'exponential', 'linear') AS better_model
FROM lines JOIN subclass_years USING (cpc_subclass) WHERE year BETWEEN 2015 AND 2019 GROUP BY cpc_subclass
