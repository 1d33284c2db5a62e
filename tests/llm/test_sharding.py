import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from rotorwatch.llm.queries import read_table, shard_manifest
from rotorwatch.llm.sharding import assign_shards, categorical_coordinate, write_shards
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_preserved,
    with_clashing_columns,
)


def group_by_shard(manifest) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(manifest.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def assert_shards_balanced(shards: dict[int, list], num_shards: int):
    sizes = [sum(row.size for row in shards[shard]) for shard in range(num_shards)]
    max_row_size = max(row.size for rows in shards.values() for row in rows)
    assert len(shards) == num_shards and all(
        abs(size - sum(sizes) / num_shards) <= max_row_size for size in sizes
    )


def test_shard_manifest_query_produces_forty_balanced_shards(spark, small_fleet):
    shards = group_by_shard(shard_manifest(spark, small_fleet))
    assert_shards_balanced(shards, 40)
    assert sorted(row[:4] for rows in shards.values() for row in rows) == sorted(
        (
            row.doc_id,
            len(row.text.encode()) + 16,
            zlib.crc32(row.text.encode()),
            "bytes",
        )
        for row in read_table(spark, small_fleet, "documents").collect()
    )


def test_splits_each_node_at_weighted_median_of_widest_dimension(spark):
    # Rows at x=0 hold half the total bytes, so the first split separates them. The left half then
    # splits on y, its widest dimension, and the right half, where y is constant, splits on x.
    cells = [(0, y, 600) for y in range(4)] + [(1, 0, 400), (2, 0, 800), (3, 0, 1200)]
    rows = [(i, str(i) * (size - 16), x, y) for i, (x, y, size) in enumerate(cells)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, x int, y int")
    shards = group_by_shard(
        assign_shards(documents, [col("x"), col("y")], target_bytes=1200)
    )
    assert [[row.doc_id for row in shards[n]] for n in range(4)] == [
        [0, 1],
        [2, 3],
        [4, 5],
        [6],
    ]


def test_splits_only_oversized_groups_across_shards(crowded_spark, tmp_path):
    rows = [(i, "the same", "hot") for i in range(100)]
    rows += [(i, f"é{i // 2}", None) for i in (*range(100, 300), 299)]
    rows += [
        (None, None, None),
        (300, "", "x"),
        (301, "long " * 20, "x"),
        (301, "twin", "x"),
    ]
    documents = with_clashing_columns(
        crowded_spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    manifest = assign_shards(
        documents, [categorical_coordinate("source"), lit(float("nan"))], shards=3
    )
    shards = group_by_shard(manifest)
    assert_shards_balanced(shards, 3)
    assignments = {
        (row.text_crc32, row.shard) for rows in shards.values() for row in rows
    }
    split_crcs = {
        crc
        for crc, count in Counter(crc for crc, _ in assignments).items()
        if count > 1
    }
    assert split_crcs == {zlib.crc32(b"the same")}

    write_shards(documents, manifest, str(tmp_path / "shards"))
    for shard, manifest_rows in shards.items():
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["doc_id"].to_pylist() == [
            row.doc_id for row in manifest_rows
        ]
    written = crowded_spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:3] for row in written) == Counter(rows)
    assert_clashing_columns_preserved(written[0])


def test_splits_heavily_duplicated_rows_across_shards(spark, tmp_path):
    rows = [(7, "again", "a")] * 60 + [(None, None, None)] * 60
    rows += [(i, f"text {i}", "b") for i in range(20)]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    manifest = assign_shards(documents, [categorical_coordinate("source")], shards=4)
    shards = group_by_shard(manifest)
    assert_shards_balanced(shards, 4)

    write_shards(documents.repartition(3), manifest, str(tmp_path / "shards"))
    for shard, manifest_rows in shards.items():
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["doc_id"].to_pylist() == [
            row.doc_id for row in manifest_rows
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            spark.createDataFrame([], DOCUMENTS_SCHEMA), [lit(0)], 2
        ).collect()
        == []
    )


@pytest.mark.parametrize("sizes", [{}, {"shards": 2, "target_bytes": 9}, {"shards": 0}])
def test_requires_exactly_one_positive_sizing_argument(spark, sizes):
    with pytest.raises(ValueError):
        assign_shards(spark.createDataFrame([], DOCUMENTS_SCHEMA), [lit(0)], **sizes)
