"""Predefined queries over a directory of the tables declared in ``rarefind.sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept
an ``output_dir``, which defaults to a new directory in the session's shared scratch space.
Each ``<topic>_sql`` module holds DuckDB SQL equivalents of the ``<topic>`` queries, used in tests.
"""
