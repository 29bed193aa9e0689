"""Built-in batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``.sql`` file of the same name specifies the job's expected output; see :mod:`auditloom.sql_twins`.
"""
