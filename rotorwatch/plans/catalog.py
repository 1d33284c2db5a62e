"""Registry of named queries for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.plans import (
    audits,
    core,
    detection,
    loads,
    models,
    reports,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (loads, core, audits, detection, reports, stored, streams, models)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
