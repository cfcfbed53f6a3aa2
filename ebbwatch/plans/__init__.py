"""Predefined queries. Each takes a SparkSession and a table source, and returns a DataFrame.

The source is anything that :func:`ebbwatch.sources.warehouse.open_warehouse` accepts. Queries that
persist data write to a new directory under ``spark.checkpoint.dir``; call the functions in
:mod:`ebbwatch.jobs` to choose the location. The ``*_sql`` modules provide independent reference
implementations in DuckDB SQL, and the tests compare the two.
"""
