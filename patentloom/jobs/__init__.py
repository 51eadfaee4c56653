"""Jobs that write data: staging, loading, refreshing, merging and publishing.

Every job is idempotent and safe to rerun after an interruption. Each returns a DataFrame that
describes the work done. If no output path is given, the job writes to a new folder under
``spark.checkpoint.dir``.
"""
