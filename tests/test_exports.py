"""Tests for reading CSV exports from disk and unpacking archives into CSV files."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rotorwatch.operators.readings import MEASURES
from rotorwatch.plans.core import csv_scan
from rotorwatch.sources.exports import read_exports, read_exports_by_header
from rotorwatch.sources.replay import unpack_exports
from tests.builders import CSV_HEADER, INF, make_df, at_hour, collect_tuples, parse_utc
from tests.comparison import assert_same_rows, run_statement

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def write(directory, name, *lines):
    (directory / name).write_text("\n".join(lines), encoding="utf-8")
    return str(directory / name)


def test_malformed_lines_are_kept_and_partially_parsed(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    lines = [
        "1, T01 ,1,2,3",
        "2,T01,word,2,3",
        "3,T01,1",
        "4,T01,1,2,3,4,5",
        '5,"T,""01","1,5", 2e1 ,-Inf',
        "6;T01;1;2;3",
        "7,T01,12f,0x1p3,Inf",
        CSV_HEADER,
    ]
    path = write(tmp_path, "a.csv", "", " ", "whatever comes first", "\t", *lines)
    assert collect_tuples(
        read_exports(spark, path), "timestamp", "turbine_id", *MEASURES
    ) == [
        ("1", " T01 ", 1.0, 2.0, 3.0),
        ("2", "T01", None, 2.0, 3.0),
        ("3", "T01", 1.0, None, None),
        ("4", "T01", 1.0, 2.0, 3.0),
        ("5", 'T,"01', None, 20.0, -INF),
        ("6;T01;1;2;3", None, None, None, None),
        ("7", "T01", None, None, INF),
        ("timestamp", "turbine_id", None, None, None),
    ]


def test_glob_read_adds_source_file_and_constant_ingestion_time(spark, tmp_path):
    for name in ("a 100%+é.csv", "b.csv", "c.txt"):
        write(tmp_path, name, CSV_HEADER, "1,T01,1,2,3")
    df = read_exports(spark, f"{tmp_path}/*.csv")
    assert collect_tuples(df, "source_file") == [("a 100%+é.csv",), ("b.csv",)]
    assert (
        len({*collect_tuples(df, "ingested_at"), *collect_tuples(df, "ingested_at")})
        == 1
    )

    ingested_at = parse_utc("2025-01-01")
    assert collect_tuples(
        read_exports(spark, f"{tmp_path}/b.csv", ingested_at), "ingested_at"
    ) == [(ingested_at,)]


def test_swapped_columns_in_positional_header_and_strict_modes(spark, tmp_path):
    header = "timestamp,turbine_id,wind_direction,wind_speed,power_output"
    path = write(tmp_path, "a.csv", header, "1,T01,270,8,3")
    assert collect_tuples(read_exports(spark, path), *MEASURES) == [(270.0, 8.0, 3.0)]
    assert collect_tuples(read_exports_by_header(spark, path).rows, *MEASURES) == [
        (8.0, 270.0, 3.0)
    ]
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_exports(spark, path, strict=True).collect()


def test_rejects_only_files_with_missing_columns(spark, tmp_path):
    write(tmp_path, "good.csv", CSV_HEADER, "1,T01,1,2,3")
    write(tmp_path, "narrow.csv", "timestamp,turbine_id,wind_speed", "1,T02,1")
    scan = read_exports_by_header(spark, str(tmp_path))
    assert collect_tuples(scan.rows, "turbine_id") == [("T01",)]
    assert collect_tuples(scan.refused) == [
        ("narrow.csv", "power_output,wind_direction")
    ]


def test_unpacking_an_archive_restores_each_file(spark):
    lines = [
        ("é.csv", 7, "last"),
        ("é.csv", 1, ""),
        ("b.csv", 1, "x"),
        ("é.csv", 2, ' "ü", '),
    ]
    output_dir = Path(unpack_exports(make_df(spark, LINES_SCHEMA, lines))).parents[1]
    assert {
        path.name: path.read_text("utf-8")
        for path in output_dir.rglob("*")
        if path.is_file()
    } == {
        "é.csv": '\n "ü", \nlast\n',
        "b.csv": "x\n",
    }


def test_large_export_is_split_into_chunks_with_same_source_file(spark):
    texts = [""] * 6 + [CSV_HEADER] + [f"{i},T01,1,2,3" for i in range(20)]
    lines = make_df(
        spark,
        LINES_SCHEMA,
        [("a.csv", line_no, text) for line_no, text in enumerate(texts, 1)],
    )
    df = read_exports(spark, unpack_exports(lines, lines_per_file=4))
    assert len(df.inputFiles()) == 7
    assert collect_tuples(df, "timestamp", "source_file") == sorted(
        (str(n), "a.csv") for n in range(20)
    )


@pytest.mark.parametrize("lines_per_file", [1, 2, 4, 1000])
def test_chunk_size_does_not_affect_parsed_rows(spark, tmp_path, lines_per_file):
    # Synthetic edge cases for the start of a file: BOMs, blank lines and carriage returns.
    bom = "\ufeff"
    data_lines = [f"{i},T01,1,2,3" for i in range(7)]
    prefixes = [
        [],
        [bom],
        [bom, CSV_HEADER],
        [bom + CSV_HEADER],
        ["", bom],
        [bom, bom],
        [""] * 5,
    ]
    prefixes += [
        ["", " ", bom + CSV_HEADER],
        [f"\r{CSV_HEADER}\rstray"],
        [CSV_HEADER, bom, bom + "x"],
    ]
    exports = {f"{i}.csv": [*lines, *data_lines] for i, lines in enumerate(prefixes)}
    for name, lines in exports.items():
        write(tmp_path, name, *lines)
    rows = [
        (name, *line) for name, lines in exports.items() for line in enumerate(lines, 1)
    ]
    unpacked_glob = unpack_exports(make_df(spark, LINES_SCHEMA, rows), lines_per_file)
    assert_same_rows(
        *(
            read_exports(spark, path, at_hour(0))
            for path in (unpacked_glob, str(tmp_path))
        )
    )


def test_special_file_names_round_trip_without_path_traversal(spark):
    names = [
        "export_10:00.csv",
        "_a.csv",
        ".a.csv",
        "../a.csv",
        "a.csv.gz",
        "",
        "a*[1] +%41é",
    ]
    names += ["escaped-name~a.csv", "a.csv"]
    lines = [
        (name, *line)
        for name in names
        for line in enumerate([CSV_HEADER, "1,T01,1,2,3"], 1)
    ]
    unpacked_glob = unpack_exports(make_df(spark, LINES_SCHEMA, lines))
    assert collect_tuples(read_exports(spark, unpacked_glob), "source_file") == [
        (name,) for name in sorted(names)
    ]
    assert len(list(Path(unpacked_glob).parents[1].glob("0/0/*"))) == len(names)


@pytest.mark.parametrize("fleet", ["tiny_fleet", "awkward_fleet"])
def test_csv_scan_returns_archive_data_rows(spark, request, fleet):
    fleet_dir = request.getfixturevalue(fleet)
    df = csv_scan(spark, fleet_dir).drop("ingested_at")
    assert_same_rows(df, run_statement("export_rows", fleet_dir))
