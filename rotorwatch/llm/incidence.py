"""Build the document-by-n-gram incidence matrix, excluding columns with only one document.

Those columns make up most of the matrix and never contribute to an overlap. To find them, entries
are partitioned by column into stripes (partitions of bounded size), and the entries of shared
columns are then repartitioned by document. Entries are packed to about seven bytes each for the
shuffle, since one row per entry would be several times the size of the corpus.

A shingle shared by too many documents would skew its stripe. These hot keys are detected by
sampling, and their entries are partitioned by document instead. The sample only affects
partitioning and the order in which columns are probed, never which entries are counted.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc

from rotorwatch.llm.arrays import (
    to_list_array,
    get_lengths,
    find_runs,
    slice_by_weight,
    then_releasing_memory,
)
from rotorwatch.llm.ordering import get_shuffle_partitions
from rotorwatch.llm.shingles import HASH_BITS, compute_shingle_sets
from rotorwatch.operators.skew import group_rows

STRIPE_ENTRIES = 1_500_000
# Caps the broadcast list of frequent shingles, which takes 16 bytes per shingle.
MAX_FREQUENT_SHINGLES = 1_000_000
_SAMPLES_PER_FREQUENT_SHINGLE = 20
_TEXT_BYTES_PER_CHUNK = 4 << 20
_PACKED_SCHEMA = "stripe int, nodes binary, values binary"


def build_incidence_matrix(
    texts: DataFrame, shingle_size: int, num_entries: int, frequent_shingles: np.ndarray
) -> DataFrame:
    """Return the sorted shared ``columns`` for each ``node`` whose ``text`` has shared shingles.

    Column ids sort by the magnitude of the document frequency and then by hash, so the rarest come
    first. ``num_entries`` is the approximate sum of all shingle set sizes, and
    ``frequent_shingles`` comes from :func:`find_frequent_shingles`.
    """
    spark = texts.sparkSession
    num_stripes = max(
        get_shuffle_partitions(spark), math.ceil(num_entries / STRIPE_ENTRIES)
    )
    frequent_bc = spark.sparkContext.broadcast(frequent_shingles)

    @then_releasing_memory
    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, hashes in _iter_entries(batches, shingle_size):
            is_frequent = _lookup_frequencies(frequent_bc.value, hashes) > 0
            partition_keys = np.where(is_frequent, _hash_nodes(nodes), hashes)
            yield _pack_stripes(
                partition_keys % num_stripes, nodes, hashes, HASH_BITS // 8
            )

    @then_releasing_memory
    def keep_shared_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes, columns = _filter_shared_entries(
            *_unpack_stripe(batches), frequent_bc.value
        )
        yield _pack_stripes(
            _hash_nodes(nodes) % num_stripes, nodes, columns, columns.itemsize
        )

    @then_releasing_memory
    def group_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, columns = _unpack_stripe(batches)
        order = np.lexsort((columns, nodes))
        starts, counts = find_runs(nodes[order])
        column_lists = to_list_array(columns[order], counts)
        yield pa.record_batch({"node": nodes[order[starts]], "columns": column_lists})

    return (
        texts.mapInArrow(partition_entries, _PACKED_SCHEMA)
        .repartitionById(num_stripes, "stripe")
        .mapInArrow(keep_shared_entries, _PACKED_SCHEMA)
        .repartitionById(num_stripes, "stripe")
        .mapInArrow(group_by_node, "node long, columns array<long>")
    )


def find_frequent_shingles(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return shingles too frequent for one task: sorted hashes in row 0, estimated counts in row 1."""
    max_group_rows = group_rows(texts.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_FREQUENT_SHINGLE / max_group_rows)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in _iter_entries(batches, shingle_size):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["hash", "seen"]
            )

    frequent_shingles = (
        texts.sample(fraction=fraction, seed=0)
        .mapInArrow(count_shingles, "hash long, seen long")
        .groupBy("hash")
        .agg(ceil(F.sum("seen") / fraction).alias("documents"))
        .filter(col("documents") > max_group_rows)
        .orderBy(desc("documents"))
        .limit(MAX_FREQUENT_SHINGLES)
        .toArrow()
        .sort_by("hash")
    )
    return np.stack([column.to_numpy() for column in frequent_shingles.columns])


def _iter_entries(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the node and shingle hash of each entry in chunks, deduplicating nodes per batch."""
    for batch in batches:
        nodes, row_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        for chunk in slice_by_weight(
            get_lengths(batch["text"])[row_indices], _TEXT_BYTES_PER_CHUNK
        ):
            hashes, set_sizes = compute_shingle_sets(
                batch["text"].take(row_indices[chunk]), shingle_size
            )
            yield np.repeat(nodes[chunk], set_sizes), hashes


def _lookup_frequencies(
    frequent_shingles: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the estimated document count of each hash, or 0 if it is not a frequent shingle."""
    frequent_hashes, counts = frequent_shingles
    if not len(frequent_hashes):
        return np.zeros(len(hashes), np.int64)
    indices = np.searchsorted(frequent_hashes, hashes).clip(
        max=len(frequent_hashes) - 1
    )
    return np.where(frequent_hashes[indices] == hashes, counts[indices], 0)


def _hash_nodes(nodes: np.ndarray) -> np.ndarray:
    """Apply a multiplicative hash so that patterns in the ids do not skew the stripes."""
    return nodes * 0x2545F4914F6CDD1D >> 32


def _pack_stripes(
    stripe_ids: np.ndarray, nodes: np.ndarray, values: np.ndarray, value_size: int
) -> pa.RecordBatch:
    """Pack entries into one row per stripe, using ``value_size`` bytes per value.

    The nodes are sorted, so their deltas compress to a few bits each.
    """
    order = np.argsort(
        stripe_ids.astype(np.min_scalar_type(stripe_ids.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(stripe_ids[order])
    groups = [order[start : start + count] for start, count in zip(starts, counts)]
    compress = zstandard.ZstdCompressor(1).compress
    value_bytes = (
        values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :value_size]
    )
    node_deltas = [compress(np.diff(nodes[group], prepend=0)) for group in groups]
    return pa.record_batch(
        {
            "stripe": stripe_ids[order[starts]].astype(np.int32),
            "nodes": pa.array(node_deltas, pa.binary()),
            "values": pa.array(
                [value_bytes[group].tobytes() for group in groups], pa.binary()
            ),
        }
    )


def _unpack_stripe(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack all batches of a stripe into node and value arrays."""
    decompress = zstandard.ZstdDecompressor().decompress
    nodes = [np.zeros(0, np.int64)]
    values = [np.zeros(0, np.int64)]
    for batch in batches:
        for node_deltas, packed_values in zip(
            batch["nodes"].to_pylist(), batch["values"].to_pylist()
        ):
            nodes.append(np.cumsum(np.frombuffer(decompress(node_deltas), np.int64)))
            value_bytes = np.frombuffer(packed_values, np.uint8).reshape(
                len(nodes[-1]), -1
            )
            values.append(
                np.pad(value_bytes, [(0, 0), (0, 8 - value_bytes.shape[1])])
                .view("<i8")
                .ravel()
            )
    return np.concatenate(nodes), np.concatenate(values)


def _filter_shared_entries(
    nodes: np.ndarray, hashes: np.ndarray, frequent_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count documents per column in one stripe and return the shared entries, sorted by node."""
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    hashes = hashes[order[starts]]
    is_shared = (counts > 1) | (_lookup_frequencies(frequent_shingles, hashes) > 0)
    nodes = nodes[order[np.repeat(is_shared, counts)]]
    hashes = hashes[is_shared]
    counts = counts[is_shared]

    # A frequent column spans many stripes, which must all assign it the same id.
    estimates = _lookup_frequencies(frequent_shingles, hashes)
    magnitude = np.frexp(np.where(estimates > 0, estimates, counts))[1].astype(np.int64)
    columns = np.repeat(magnitude << HASH_BITS | hashes, counts)
    node_order = np.argsort(nodes, kind="stable")
    distinct_indices = node_order[find_runs(nodes[node_order], columns[node_order])[0]]
    return nodes[distinct_indices], columns[distinct_indices]
