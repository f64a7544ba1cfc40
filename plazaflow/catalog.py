"""Discover the named queries and load their equivalent SQL statements."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("jobs", "plans", "streaming", "models")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every library function whose first parameters are ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in PACKAGES:
        for module in iter_modules(
            import_module(f"plazaflow.{package}").__path__, f"plazaflow.{package}."
        ):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries


def load_sql_statements() -> dict[str, str]:
    """Load the equivalent DuckDB statements, keyed by query name. They run against a data directory's tables.

    In a ``.sql`` file, ``{{name}}`` expands to the statement in ``name.sql`` as a subquery.
    """
    sql_dirs = (resources.files(f"plazaflow.{package}") / "sql" for package in PACKAGES)
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_template(match[1])})",
            templates[name],
        )

    return {
        name: render_template(name) for name in discover_queries() if name in templates
    }
