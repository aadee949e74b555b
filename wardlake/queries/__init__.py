"""Ad hoc query API for every result: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the landed input tables. Functions that run a job write its tables to a temporary folder under
``spark.checkpoint.dir``, which lasts until the process exits, and return the stored result. To retain the tables, or
to configure the reporting date or time windows, use the jobs in ``wardlake.plans`` or the CLI instead.
"""
