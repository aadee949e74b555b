"""Column expressions shared by all layers, using only built-in Spark functions."""
