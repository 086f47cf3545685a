"""Runnable jobs.

Every job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads a directory of input tables. Jobs
that write output take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs with exact results have a reference DuckDB query in the matching ``*_sql``
module, and the tests compare the two.
"""
