"""Literals and combinators for building Spark SQL expressions."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Return a double literal, or null for non-finite values.

    Without the `D` suffix, Spark would parse 0.5 as a decimal.
    """
    return f"({float(value)!r}D)" if math.isfinite(value) else "double(NULL)"


def timestamp_literal(value: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal in UTC, so the session time zone cannot shift it."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate over string literals, or `false` if `choices` is empty."""
    in_list = ", ".join(map(text, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def sum_of(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def alias_expressions(expressions: Mapping[str, object]) -> list[str]:
    """Alias each expression with its key in the mapping."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> str:
    """Build a SQL generator that explodes each input row into one row per record of expressions."""
    structs = (f"struct({', '.join(alias_expressions(record))})" for record in records)
    return f"inline(array({', '.join(structs)}))"
