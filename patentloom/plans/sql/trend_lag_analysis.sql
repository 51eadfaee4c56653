SELECT max(peak_year) FILTER (series = 'semiconductor') AS h01l_peak_year,
       max(peak_year) FILTER (series = 'computing') AS g06f_peak_year,
       g06f_peak_year - h01l_peak_year AS chips_to_software_lag,
       max(peak_year) FILTER (series = 'transmission') AS h04l_peak_year,
       max(peak_year) FILTER (series = 'wireless') AS h04w_peak_year,
       h04w_peak_year - h04l_peak_year AS infra_to_mobile_lag,
       (SELECT round_even(slope * 100, 0) / 100 FROM wireless_line) AS forecast_slope
FROM rivalry_figures WHERE analysis LIKE 'trend%'
