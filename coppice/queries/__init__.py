"""Predefined reports and jobs that run against a directory of the flower tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write use a trial
workspace and never modify ``data_dir``. The ``*_sql`` modules provide the equivalent DuckDB SQL.
"""
