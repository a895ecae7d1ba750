"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output take ``output_dir`` and commit all outputs there atomically. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
equivalent reference queries in plain SQL, which the tests run on DuckDB.
"""
