SELECT race, series, year, projected::BIGINT AS projected_patents FROM race_projections WHERE kind = 'filings'
