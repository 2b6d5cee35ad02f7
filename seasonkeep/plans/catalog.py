"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seasonkeep.plans import (
    features,
    files,
    monitoring,
    quality,
    quick_training,
    scoring,
    training,
    usage,
)


def build_query_catalog(
    quick: bool = False,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public queries by name. With ``quick``, training queries fit small models."""
    modules = [features, files, monitoring, quality, scoring, training, usage]
    return {
        name: query
        for module in ([*modules, quick_training] if quick else modules)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith(("_", "read_"))
    }
