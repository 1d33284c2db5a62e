"""Exact Jaccard similarity self-join on word n-grams, using blocked sparse matrix multiplication.

The incidence matrix has a row per document and a column per shingle, so multiplying it by its
transpose gives the overlap of every pair. Rows are split into blocks of bounded size, and each task
computes the overlaps for one pair of blocks. For a threshold t, bounds derived from the set sizes
alone prune nearly all of the product:

- A document of n shingles needs an overlap of t * n. Rows with fewer shared columns are dropped.
- The rarest column that two linked documents share is then among the first (1 - t) * n + 1 of both,
  their *prefix*. In the smaller one it is among the first (1 - t) / (1 + t) * n + 1, its *head*.
  A row is therefore sent only to blocks with a candidate of compatible size on such a column.
- Two documents are linked if their overlap is at least t / (1 + t) of the sum of their sizes.

Connected components do not need every link. The first pass compares each document with the first
document of each of its prefix columns, which connects most near-duplicates. The second pass checks
all remaining pairs except those within each column's largest component. The cost of a large cluster
of near-duplicates is thus roughly linear rather than quadratic, and no link between different
components is missed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rotorwatch.functions.names import quoted
from rotorwatch.llm.arrays import get_lengths, release_memory
from rotorwatch.llm.hashing import digest
from rotorwatch.llm.incidence import find_frequent_shingles, build_incidence_matrix
from rotorwatch.llm.linking import (
    FOREST_SCHEMA,
    UnionFind,
    connect,
    with_component,
    with_link_count,
    with_canonical_node,
)
from rotorwatch.llm.ordering import with_prefix_sums
from rotorwatch.llm.shingles import shingle_count
from rotorwatch.llm.sparse_product import count_overlaps
from rotorwatch.operators.skew import join_lookup
from rotorwatch.validation import require_columns, require_positive
from rotorwatch.workspace import checkpoint, materialise, materialise_step

BLOCK_ROWS = 1_024
# A row with more columns than this counts as multiple rows towards the block size.
_ROW_ENTRIES = 512


def link_similar_texts(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    Returns one row per ``doc_id``, with its shingle set size as ``n_shingles`` and the smallest id
    in its connected component as ``component_id``. ``count_links`` adds ``n_links``, the number of
    other documents directly linked to it; this requires counting all near-duplicate pairs, though
    they are never output. ``block_rows`` only affects task size.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words is a single shingle. A null or blank text has no shingles and is never linked. Identical
    texts are deduplicated before the join. Rows with a null id are dropped, and for duplicate ids
    the text with the most shingles is used. Empty input returns no rows.
    """
    require_columns(documents, ["doc_id", "text"])
    require_positive("width", width)
    require_positive("block_rows", block_rows)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold!r}")
    spark = documents.sparkSession
    bound = Fraction(threshold).limit_denominator(1_000_000)
    node = col("doc_id").cast("long")
    texts = documents.filter(node.isNotNull()).select(node.alias("node"), "text")
    versions = materialise(
        texts.select("node", shingle_count("text", width).alias("size"), _text_digest())
    )
    members = materialise(with_canonical_node(_deduplicate_by_id(versions)))
    matrix = materialise(_build_candidate_rows(texts, versions, members, width, bound))
    postings = _build_prefix_postings(matrix)

    def find_links(meetings: DataFrame) -> DataFrame:
        return materialise_step(
            spark, _verify_candidates, matrix, meetings, bound, block_rows
        )

    if count_links:
        forests = find_links(_all_candidates(postings))
        roots = connect(forests)
        members = with_link_count(members, forests)
    else:
        roots = connect(find_links(_candidates_with_first_document(postings)))
        if not (
            unresolved := checkpoint(
                _filter_multi_component_postings(with_component(postings, roots))
            )
        ).isEmpty():
            forests = find_links(_candidates_across_components(unresolved))
            roots = connect(roots.union(forests.select("node", "root")))
    return with_component(members, roots).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`link_similar_texts` component.

    All columns are preserved. Rows with a null id are kept, and rows that share an id are kept or
    dropped together.
    """
    components = link_similar_texts(documents, threshold, width)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    deduplicated = join_lookup(documents, duplicate_ids, "doc_id", "left_anti")
    return deduplicated.select(*map(quoted, documents.columns))


def _text_digest() -> Column:
    return digest("text").alias("digest")


def _deduplicate_by_id(versions: DataFrame) -> DataFrame:
    largest_version = F.max(struct("size", "digest")).alias("version")
    digest_if_nonempty = when(col("version.size") > 0, col("version.digest"))
    return (
        versions.groupBy(col("node").alias("id"))
        .agg(largest_version)
        .select("id", "version.size", digest_if_nonempty.alias("digest"))
    )


def _build_candidate_rows(
    texts: DataFrame,
    versions: DataFrame,
    members: DataFrame,
    width: int,
    bound: Fraction,
) -> DataFrame:
    """Build matrix rows for distinct texts with enough shared shingles to meet the threshold."""
    canonical = members.filter((col("id") == col("node")) & (col("size") > 0))
    excluded = versions.select("node", "digest").subtract(
        canonical.select("node", "digest")
    )
    distinct = join_lookup(
        texts.select("*", _text_digest()), excluded, excluded.columns, "left_anti"
    )
    n_entries = canonical.agg(F.sum("size")).first()[0] or 0
    rows = build_incidence_matrix(
        distinct.drop("digest"), width, n_entries, find_frequent_shingles(texts, width)
    )

    def prefix_length(ratio: Fraction) -> Column:
        """Return the number of shared columns minus the minimum required overlap, plus one."""
        min_overlap = expr(
            f"(size * {ratio.numerator} - 1) DIV {ratio.denominator} + 1"
        )
        return (array_size("columns") - min_overlap + 1).cast("int")

    return (
        rows.join(canonical.select("node", "size", "copies"), "node")
        .filter(prefix_length(bound) > 0)
        .withColumn("prefix", F.slice("columns", 1, prefix_length(bound)))
        .withColumn("head", prefix_length(2 * bound / (1 + bound)))
    )


def _build_prefix_postings(matrix: DataFrame) -> DataFrame:
    """Explode each ``node``'s prefix into one row per ``column``, with an ``in_head`` flag."""
    exploded = matrix.select(
        "node", "head", posexplode("prefix").alias("place", "column")
    )
    return exploded.select(
        "node", "column", (col("place") < col("head")).alias("in_head")
    )


def _candidates_with_first_document(postings: DataFrame) -> DataFrame:
    """Pair each column's first document with all documents that have the column in their prefix."""
    first_nodes = (
        postings.filter("in_head").groupBy("column").agg(F.min("node").alias("meeting"))
    )
    return (
        join_lookup(postings, first_nodes, "column")
        .select("meeting", (col("node") == col("meeting")).alias("is_host"), "node")
        .distinct()
        .withColumn("locality", col("meeting"))
    )


def _filter_multi_component_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose column spans multiple components, adding the largest as ``leader``."""
    column_stats = (
        postings.groupBy("column", "component_id")
        .agg(count("*").alias("members"), F.max("in_head").alias("in_head"))
        .groupBy("column")
        .agg(
            max_by("component_id", struct("members", -col("component_id"))).alias(
                "leader"
            ),
            ((count("*") > 1) & F.max("in_head")).alias("is_contested"),
        )
    )
    return join_lookup(
        postings, column_stats.filter("is_contested").drop("is_contested"), "column"
    )


def _candidates_across_components(postings: DataFrame) -> DataFrame:
    """Like :func:`_all_candidates`, but skip pairs within each column's largest component.

    A document outside that component is compared with all of the column's documents if it has the
    column in its head. Otherwise, it only remains to compare it with the members of the largest
    component that have the column in their head.
    """
    in_head = col("in_head")
    outside_largest = col("component_id") != col("leader")
    return _build_candidate_groups(
        postings.withColumn(
            "locality", struct("leader", outside_largest, "component_id")
        ),
        (outside_largest & in_head, lit(True)),
        (outside_largest & ~in_head, ~outside_largest & in_head),
    )


def _all_candidates(postings: DataFrame) -> DataFrame:
    """Build candidate groups for all pairs sharing a prefix column that is in either one's head."""
    first_nodes = (
        postings.filter("in_head")
        .groupBy("column")
        .agg(F.min("node").alias("locality"))
    )
    return _build_candidate_groups(
        join_lookup(postings, first_nodes, "column"), (col("in_head"), lit(True))
    )


def _build_candidate_groups(
    postings: DataFrame, *condition_pairs: tuple[Column, Column]
) -> DataFrame:
    """Build one candidate group, keyed by ``meeting``, per column and pair of conditions.

    The conditions select the two sides to compare; ``is_host`` is true for the first side.
    """
    memberships = [
        when(
            condition, struct(lit(index).alias("number"), lit(is_host).alias("is_host"))
        )
        for index, conditions in enumerate(condition_pairs)
        for is_host, condition in zip((True, False), conditions)
    ]
    exploded = postings.select("*", inline(array_compact(array(*memberships))))
    group_id = xxhash64("column", "number").alias("meeting")
    return exploded.select(group_id, "is_host", "node", "locality")


def _verify_candidates(
    matrix: DataFrame, meetings: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Find links in the product tiles that compare the two sides of each candidate group.

    ``meetings`` holds the candidate groups. Rows are assigned to blocks in ``locality`` order, so
    most comparisons stay within a single block.
    """
    meetings = checkpoint(meetings)
    row_weight = greatest("size", lit(_ROW_ENTRIES))
    nodes = meetings.groupBy("node").agg(F.min("locality").alias("locality"))
    node_sizes = nodes.join(matrix.select("node", "size"), "node")
    blocks = with_prefix_sums(
        node_sizes, ["locality", "node"], before=row_weight
    ).select(
        "node",
        "size",
        floor(col("before") / (block_rows * _ROW_ENTRIES)).alias("block"),
    )
    candidates = join_lookup(meetings.drop("locality"), blocks, "node")
    partner_size_ranges = candidates.groupBy(
        "meeting", (~col("is_host")).alias("is_host"), col("block").alias("partner")
    ).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))

    def meets_size_ratio(smaller: str, larger: str) -> Column:
        return col(smaller) * bound.denominator >= col(larger) * bound.numerator

    def process_tile(rows: pa.Table) -> pa.Table:
        links = _find_links_in_tile(rows.sort_by("block"), bound)
        release_memory()
        return links

    tile_assignments = (
        join_lookup(candidates, partner_size_ranges, ["meeting", "is_host"])
        .filter(
            meets_size_ratio("size", "smallest") & meets_size_ratio("largest", "size")
        )
        .select("node", "block", "partner")
        .distinct()
    )
    return (
        join_lookup(
            matrix.select("node", "size", "copies", "columns"), tile_assignments, "node"
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .groupBy("left", "right")
        .applyInArrow(process_tile, FOREST_SCHEMA)
    )


def _find_links_in_tile(rows: pa.Table, bound: Fraction) -> pa.Table:
    """Multiply a block by itself or by another block and return the links as a union-find forest."""
    blocks = rows["block"].to_numpy()
    sizes = rows["size"].to_numpy()
    left = range(np.searchsorted(blocks, rows["left"][0].as_py(), "right"))
    right = range(np.searchsorted(blocks, rows["right"][0].as_py()), len(rows))
    columns = pc.list_flatten(rows["columns"]).to_numpy()
    overlaps = count_overlaps(columns, get_lengths(rows["columns"]), left, right)
    union_sizes = np.add.outer(sizes[: left.stop], sizes[right.start :]) - overlaps
    is_linked = overlaps * bound.denominator >= union_sizes * bound.numerator
    left_indices, right_indices = np.nonzero(
        np.triu(is_linked, 1) if left == right else is_linked
    )
    forest = UnionFind(rows["node"].to_numpy(), rows["copies"].to_numpy())
    forest.link(left_indices, right_indices + right.start)
    return forest.table()
