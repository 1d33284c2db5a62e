"""Connected components by star contraction.

Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Chains shrink by a constant factor per iteration, the edge count never
grows, and a node's neighbours are only ever aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rotorwatch.operators.skew import join_lookup
from rotorwatch.workspace import checkpoint, materialise


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has columns ``a`` and ``b`` of the same orderable type. Roots get no output row.
    """
    edges = checkpoint(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        # Materialising also resets Spark's size estimate, which every self-join would square.
        edges = materialise(_small_star(checkpoint(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node to its minimum neighbour and reconnect its other smaller neighbours there."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "high"), "high")
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
