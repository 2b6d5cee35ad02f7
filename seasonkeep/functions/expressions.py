"""Helpers for building SQL expressions and literals."""

import json
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, from_json, lit


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named_expressions(**expressions: str) -> list[Column]:
    """Convert ``alias=sql_expression`` keyword arguments to aliased columns."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def prevent_inlining(column: Column, name: str) -> Column:
    """Wrap an expensive ``select`` expression so that downstream filters do not recompute it.

    Predicate pushdown inlines an ordinary expression into each filter. Exploding a single-element
    array acts as an optimization barrier.
    """
    return explode(array(column)).alias(name)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a wall-clock ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def string_array_literal(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal that uses one plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
