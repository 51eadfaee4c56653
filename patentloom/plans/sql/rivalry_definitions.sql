-- Each series of each rivalry: its first year, a pattern for its subclasses, its rival and its two periods.
SELECT * FROM (VALUES
    ('diag_smartphones_vs_telephony', 'wireless', 1990, 'H04W', 'telephony', NULL),
    ('diag_smartphones_vs_telephony', 'telephony', 1990, 'H04M', NULL, NULL),
    ('diag_ev_vs_combustion', 'ev', 1990, 'B60L', 'combustion', NULL),
    ('diag_ev_vs_combustion', 'combustion', 1990, 'F02D|F02M', NULL, NULL),
    ('diag_ai_vs_software', 'ai', 1990, 'G06N', NULL, NULL),
    ('diag_ai_vs_software', 'software', 1990, 'G06F', NULL, NULL),
    ('diag_clean_vs_fossil', 'clean_energy', 1990, 'Y02E', 'fossil_fuel', NULL),
    ('diag_clean_vs_fossil', 'fossil_fuel', 1990, '(?is)(F02|C10).*', NULL, NULL),
    ('trend_chips_before_software', 'semiconductor', 1976, 'H01L', NULL, NULL),
    ('trend_chips_before_software', 'computing', 1976, 'G06F', NULL, NULL),
    ('trend_infra_before_mobile', 'transmission', 1990, 'H04L', NULL, NULL),
    ('trend_infra_before_mobile', 'wireless', 1990, 'H04W', NULL, NULL),
    ('guard_fintech_vs_banking', 'traditional_banking', 1995, 'G06Q', 'digital_finance', [2010, 2014, 2016, 2020]),
    ('guard_fintech_vs_banking', 'digital_finance', 1995, 'H04L', 'traditional_banking', [2010, 2014, 2016, 2020]),
    ('guard_genomics_vs_pharma', 'chemical_pharma', 1990, 'A61K', 'genomics', [2005, 2011, 2013, 2019]),
    ('guard_genomics_vs_pharma', 'genomics', 1990, 'C12N', 'chemical_pharma', [2005, 2011, 2013, 2019]),
    ('guard_ecommerce_vs_retail', 'commerce', 2000, 'G06Q', 'drone', [2008, 2011, 2013, 2018]),
    ('guard_ecommerce_vs_retail', 'drone', 2000, 'B64U', 'commerce', [2008, 2011, 2013, 2018]),
    ('media_streaming_vs_optical', 'optical_disc', 1995, 'G11B', NULL, [2002, 2006, 2009, 2014]),
    ('media_streaming_vs_optical', 'streaming', 1995, 'H04L', 'optical_disc', [2002, 2006, 2009, 2014]),
    ('energy_renewables_vs_fossil', 'fossil_extraction', 1995, 'E21B', NULL, [2010, 2014, 2016, 2020]),
    ('energy_renewables_vs_fossil', 'solar', 1995, 'H02S', 'fossil_extraction', [2010, 2014, 2016, 2020]),
    ('energy_renewables_vs_fossil', 'wind', 1995, 'F03D', 'fossil_extraction', [2010, 2014, 2016, 2020]),
    ('energy_renewables_vs_fossil', 'total_renewable', 1995, 'H02S|F03D', 'fossil_extraction', [2010, 2014, 2016, 2020]),
    ('energy_battery_vs_oil', 'oil_extraction', 1995, 'E21B', NULL, [2010, 2014, 2016, 2020]),
    ('energy_battery_vs_oil', 'battery', 1995, 'H01M', 'oil_extraction', [2010, 2014, 2016, 2020])
) AS definitions (analysis, series, first_year, pattern, rival, periods)
