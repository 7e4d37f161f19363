"""Named queries and jobs.

Each is a function that takes ``(spark, source, ...)`` and returns a DataFrame. ``source`` is a
directory of Parquet source tables, the directory of a built store, or a ``Catalog``, which can
combine the two or read CSV. Jobs that write take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

``sql/`` holds a DuckDB equivalent of every query expressible in SQL, used as a reference in tests.
"""
