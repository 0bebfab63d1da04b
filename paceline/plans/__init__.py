"""Entry points for all reports, audits and jobs, callable as ``query(spark, data_dir)``.

Jobs run this way write to a temporary warehouse and never modify the data directory. The ``_SQL``
constant next to a query is its DuckDB reference implementation over the same tables, written for
clarity rather than scale. The tests compare the two results.
"""
