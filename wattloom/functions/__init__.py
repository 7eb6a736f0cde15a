"""Column expressions, plus numeric helpers for those that have no Spark built-in."""
