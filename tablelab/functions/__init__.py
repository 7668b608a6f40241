"""Column expressions composed of built-in Spark functions. Columns are passed by name."""
