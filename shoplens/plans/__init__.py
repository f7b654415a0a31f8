"""Named queries: each takes ``(spark, data_dir)`` plus optional parameters and returns a DataFrame."""
