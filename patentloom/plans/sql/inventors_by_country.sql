SELECT country, inventor_name, patents,
       dense_rank() OVER (PARTITION BY country ORDER BY patents DESC)::INTEGER AS country_rank
FROM inventor_totals QUALIFY country_rank <= 3
