"""Reusable DataFrame -> DataFrame operators, each planned as Spark joins, aggregations,
windows or Arrow-batched partition functions."""
