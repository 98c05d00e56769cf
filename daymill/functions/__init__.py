"""Column expressions that use only built-in Spark functions, so they never start a Python worker."""
