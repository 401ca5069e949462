"""Queries of the module of the same name, stated a second time for DuckDB.

Each constant is named after its query and runs over views named after the input tables. They say
what the result is without regard to speed; the tests compare the two.
"""
