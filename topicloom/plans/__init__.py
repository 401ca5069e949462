"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

``data`` is the folder containing the input tables, or a ``Tables`` with the location of each one. Queries that
write also take ``output``, the base output folder; it defaults to a scratch folder that exists for the
lifetime of the application. The ``sql`` folder contains DuckDB equivalents of many of the queries.
"""
