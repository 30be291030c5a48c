"""Batch jobs. Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame.

Each job module has a companion ``*_sql`` module with equivalent DuckDB SQL queries for the jobs'
default options. The test suite compares their results.
"""
