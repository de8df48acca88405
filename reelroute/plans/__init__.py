"""Predefined queries over a dataset folder. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

A dataset folder contains the Parquet tables declared in :mod:`reelroute.sources.tables`. Each query module has a
matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
