"""Prebuilt analyses and jobs.

Functions taking ``(spark, data_dir)`` read the Parquet tables in a data directory. Any intermediate output goes to
the optional ``output_dir``, by default a new path in the shared directory. The other functions are file-to-file jobs.
Most modules have a ``<module>_sql`` counterpart with DuckDB reference queries, and tests check that the results match.
"""
