"""Catalog of named queries and their reference SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from throttlescope.queries import (
    contrasts,
    descriptive,
    dimensions,
    hypotheses,
    ingest,
    logs,
    lookups,
    models,
    publishing,
    quality,
    rates,
    reliability,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    logs,
    dimensions,
    lookups,
    quality,
    rates,
    publishing,
    descriptive,
    reliability,
    hypotheses,
    contrasts,
    models,
    streams,
    upkeep,
)

_SQL_FOLDER = resources.files(__package__) / "sql"


def get_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_reference_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that defines a query's expected result from the input tables.

    The SQL is not designed to scale. Each file declares its dependencies in a `-- uses: a, b`
    line, and these are included as CTEs.
    """
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        statements.setdefault(cte_name, statement)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
