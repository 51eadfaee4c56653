SELECT race, challenger_r2, incumbent_r2, crossover_year, crossover_range
FROM race_outcomes WHERE kind = 'impact' AND series IN ('cn', 'renewable')
