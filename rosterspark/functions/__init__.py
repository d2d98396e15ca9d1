"""Column expressions for roster data, using only built-in Spark functions (no UDFs)."""
