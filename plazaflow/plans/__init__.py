"""Business logic, expressed as DataFrame transformations.

Each module ends with its named queries, which apply the transformations to a data directory. ``sql/`` contains
equivalent DuckDB queries that the tests use as a reference.
"""
