"""Ready-made jobs: each reads a folder of raw tables and returns a DataFrame.

Every job function takes ``(spark, folder)`` plus keyword parameters with
documented defaults. Where a job's result can be stated in SQL, the module
also holds that SQL (for DuckDB, over views named like the raw tables) as a
constant, used by the test suite as an independent check.
"""
