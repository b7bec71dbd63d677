"""Column expressions that use only built-in Spark functions and are time zone independent."""
