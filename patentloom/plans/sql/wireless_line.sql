SELECT regr_slope(wireless_patents, year) AS slope, regr_intercept(wireless_patents, year) AS intercept,
       max(year) AS last_year
FROM trend_wireless_history WHERE year <= 2019 HAVING count(*) >= 2
