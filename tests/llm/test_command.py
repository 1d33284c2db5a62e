"""End-to-end tests of every CLI job on synthetic edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from rotorwatch.llm import __main__ as command
from tests.builders import make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    INF,
    NAN,
    generate_words,
    with_clashing_columns,
)

TEXTS = [
    *("\n".join(generate_words(seed, 40)) for seed in (*range(12), 0)),
    None,
    "",
    " \n\n\n",
    "x" * 5000,
]
VECTORS = [
    [random.Random(9 * seed + n).gauss(0, 1) for n in range(9)] for seed in range(25)
]
VECTORS += [VECTORS[0], None, [], [0.0] * 9, [NAN] * 9, [INF] * 9, [None, *[1.0] * 8]]
URLS = [
    None,
    "",
    "example.org/es/",
    "https://WWW.Example.org/es/1",
    "http://example.com/fr/?#",
]
TABLES = {
    "documents": (
        f"{DOCUMENTS_SCHEMA}, lang string, n_chars long",
        [
            (n, text, [None, "a", "b"][n % 3], None, None)
            for n, text in enumerate(TEXTS)
        ],
    ),
    "labels": (
        "doc_id long, quality int",
        [(n, [0, 1, None][n % 3]) for n in range(20)],
    ),
    "embeddings": (EMBEDDINGS_SCHEMA, list(enumerate(VECTORS))),
    "pages": ("page_id long, url string", list(enumerate(URLS))),
}
# Each table also gets a duplicate of its first row and an all-null row.
EXPECTED_ROW_COUNTS = dict.fromkeys(
    ["quality", "mix", "licenses", "tokens", "lines", "shards"], len(TEXTS) + 2
)
EXPECTED_ROW_COUNTS |= {"similar-texts": len(TEXTS), "similar-vectors": len(VECTORS)}
EXPECTED_ROW_COUNTS |= {"urls": len(URLS) + 2, "neighbours": 2 * 20}


def run(spark, job, tables):
    args = [job, "--tables", str(tables), "--output", str(tables / job)]
    command.run(spark, command.parse_arguments(args))
    return pq.read_table(tables / job)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    edge_case_dir, empty_dir = map(
        tmp_path_factory.mktemp, ("awkward_corpus", "empty_corpus")
    )
    for name, (ddl, rows) in TABLES.items():
        rows = [*rows, rows[0], (None,) * len(rows[0])]
        table = with_clashing_columns(make_df(spark, ddl, rows)).toArrow()
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")
    with ThreadPoolExecutor(8) as pool:
        return {
            job: [
                pool.submit(run, spark, job, tables)
                for tables in (edge_case_dir, empty_dir)
            ]
            for job in command.JOBS
        }


@pytest.mark.parametrize("job", command.JOBS)
def test_row_counts_and_columns_for_edge_case_and_empty_input(results, job):
    edge_case_output, empty_output = (future.result() for future in results[job])
    assert (edge_case_output.num_rows, empty_output.num_rows) == (
        EXPECTED_ROW_COUNTS[job],
        0,
    )
    assert edge_case_output.column_names == empty_output.column_names


def test_existing_output_raises_before_reading_input(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    with pytest.raises(FileExistsError):
        run(spark, "lines", tmp_path)
