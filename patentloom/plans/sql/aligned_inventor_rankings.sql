SELECT position, r.name AS raw_name, raw_patents, h.name AS h_name, h_index
FROM weighted_inventors_raw r JOIN weighted_inventors_hindex h USING (position)
