"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries never modify their input. Those that write tables use an isolated workspace, so they
act as a dry run of the real job. Each ``*_sql`` module defines, in DuckDB SQL, the expected
results of the queries in the corresponding module.
"""
