"""The analytics jobs. Each job is a function ``job(spark, tables_dir, **params)`` that
reads the Parquet tables under ``tables_dir`` and returns a DataFrame.

Where a job's result can be stated in plain SQL, the SQL sits next to the job as a
constant named ``<JOB>_SQL``; it is written for DuckDB over views named like the
tables and serves as an independent check of the Spark plan.
"""
