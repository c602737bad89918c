"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Queries that write data use a fresh workspace under the cluster's shared directory. The
``*_sql`` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""
