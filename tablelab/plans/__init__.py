"""Named jobs that run against a directory of Parquet tables.

Every public function in the job modules takes ``(spark, tables)`` and returns a DataFrame. Jobs
that also write data accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.

Each ``<name>_sql`` module holds DuckDB reference queries for the jobs in ``<name>`` that can be
expressed in SQL. The tests validate job results against these queries.
"""
