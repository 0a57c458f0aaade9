"""tablewright: batch and streaming analytics over service-call, diamond, flight,
event-date and census tables, built on Spark DataFrames and SQL.

Modules:
    functions   column expressions: strict date and time parsing, code parsing, CSV fields
    sources     readers and writers: CSV, Parquet tables, file listings, catalog objects
    operators   reusable DataFrame -> DataFrame operators (summaries, versions, components, ...)
    plans       the analyses themselves, one module per dataset
    streaming   Structured Streaming jobs over the service-call feed
    jobs        every analysis as a function of (spark, data_dir)
"""

__version__ = "0.1.0"
