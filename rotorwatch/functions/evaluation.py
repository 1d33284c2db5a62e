"""Helpers that control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, even if a later filter uses it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. Exploding a single-element array adds a generator, which blocks this predicate
    pushdown. Like any generator, the result must be a top-level output column.
    """
    return explode(array(expr))
