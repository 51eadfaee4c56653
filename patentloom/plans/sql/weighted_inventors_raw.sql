SELECT position, name, patents AS raw_patents FROM top_inventors
