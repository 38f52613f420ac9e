"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Each query module has a companion ``_sql`` module with reference implementations in plain DuckDB SQL. The tests
compare their results.
"""
