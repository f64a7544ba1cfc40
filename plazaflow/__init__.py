"""Spark jobs that turn crawled toll plaza pages into revenue, fee and per-state insight tables."""

__version__ = "0.1.0"
