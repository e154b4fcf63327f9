"""Column expressions composed of Spark built-in functions; nothing here reads data or triggers an action."""
