"""Column expressions that use built-in Spark SQL functions to avoid starting Python workers."""
