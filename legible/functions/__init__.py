"""Column expressions for references and text, using only built-in Spark functions."""
