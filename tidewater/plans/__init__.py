"""The jobs: one module per dataset.

Each job exists twice: as a pure function of DataFrames (for reuse in
streams and tests) and as a function of ``(spark, tables_root)`` that reads
the stored tables and returns the result DataFrame.
"""
