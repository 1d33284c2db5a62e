"""Group near duplicates from per-task links without materialising the matching pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rotorwatch.operators.components import find_connected_components
from rotorwatch.operators.skew import join_lookup, skew_join

FOREST_SCHEMA = "node long, root long, links long"


class UnionFind:
    """Union-find over the rows of one task, tracking each row's link count and component.

    Each row represents ``copies`` identical items. The output never has more rows than the input,
    regardless of how many pairs are linked.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._group = np.arange(len(ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of row indices and count their links. Each pair must be passed only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (is_disjoint := self._group[left] != self._group[right]).any():
            left = self._group[left[is_disjoint]]
            right = self._group[right[is_disjoint]]
            np.minimum.at(self._group, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._group[self._group], self._group
            ):
                self._group = grandparents

    def table(self) -> pa.Table:
        """Return linked rows in ``FOREST_SCHEMA``, with each component's minimum id as root."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._group, self._ids)
        forest = pa.table(
            {"node": self._ids, "root": min_ids[self._group], "links": self._links}
        )
        return forest.filter(self._links > 0)


def connect(forests: DataFrame) -> DataFrame:
    """Merge the per-task components, returning ``node`` and ``root`` for each non-root node."""
    return find_connected_components(
        forests.select(col("node").alias("a"), col("root").alias("b"))
    )


def with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining the result of :func:`connect` on ``node``."""
    joined = skew_join(df, roots, "node", "left")
    return joined.withColumn("component_id", coalesce("root", "node")).drop("root")


def with_link_count(df: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``n_links``: the link count of the row's ``node`` plus its ``copies - 1`` duplicates."""
    totals = forests.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return (
        join_lookup(df, totals, "node", "left")
        .withColumn("n_links", n_links)
        .drop("links")
    )


def with_canonical_node(df: DataFrame) -> DataFrame:
    """Add ``node`` and ``copies``: the minimum ``id`` and the row count for each ``digest``.

    Rows with a null digest are treated as unique.
    """
    duplicates = (
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return join_lookup(df, duplicates, "digest", "left").withColumns(
        {"node": coalesce("node", "id"), "copies": coalesce("copies", lit(1))}
    )
