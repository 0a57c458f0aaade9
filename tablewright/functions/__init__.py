"""Column expressions shared by the analyses: all built from Spark SQL functions."""
