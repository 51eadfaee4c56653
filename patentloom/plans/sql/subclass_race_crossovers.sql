SELECT race AS cpc_subclass, challenger_r2 AS cn_r2, incumbent_r2 AS us_r2, crossover_year, crossover_range
FROM race_outcomes WHERE kind = 'subclass' AND series = 'cn' AND points >= 3
