SELECT count(*) AS total_patents FROM patents
