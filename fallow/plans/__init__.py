"""Batch jobs and reports. Each is a function that takes ``(spark, source, ...)`` and returns a DataFrame.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching Spark module, written for
clarity rather than scale. The tests compare the two.
"""
