"""Batch jobs.

Every job is a function that takes ``(spark, data_dir)``, accepts settings as keyword arguments and returns a DataFrame.
Jobs that write output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where possible, a ``.sql`` file of the same name alongside the job provides a reference query in plain SQL. The tests
run these queries on DuckDB and compare the results with the job's output.
"""
