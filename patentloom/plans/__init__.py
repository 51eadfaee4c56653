"""Analysis queries. Each takes a SparkSession and a source, and returns a DataFrame.

A source is a warehouse folder, a folder of raw extracts or an open warehouse. Results are unordered;
rankings include a ``position`` and break ties by ascending id, so they are deterministic. Years are
filing years and ranges are inclusive. The ``sql`` folder contains equivalent queries in plain SQL.
"""
