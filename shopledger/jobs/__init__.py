"""Ready-to-run jobs.

Each job is a function ``job(spark, folder)`` that reads the tables it needs from ``folder`` (one
``<table>.parquet`` per table) and returns the result DataFrame, with the report parameters the shop uses
as defaults. Where a job's result can be stated in SQL, the SQL sits beside it as a constant named after what
it computes; it runs unchanged in DuckDB over views named like the tables and is used to test the job.
"""
