"""Jobs and reports. Each takes `(spark, data_dir, state_dir=None, ...)` and returns a DataFrame."""
