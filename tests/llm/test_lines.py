import random
from collections import Counter

from rotorwatch.llm.lines import drop_repeated_lines, remove_repeated_lines
from rotorwatch.llm.queries import deduplicated_lines, read_table
from tests.llm.corpora import assert_clashing_columns_preserved, with_clashing_columns

TEXTS_SCHEMA = "doc_id long, text string"


def deduplicate_lines_brute_force(texts: dict[int, str]) -> dict[int, str]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, to_remove = text.split("\n"), set()
        non_blank = [
            item
            for item in enumerate(line.encode().strip() for line in lines)
            if item[1]
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            line_numbers, content = zip(*window)
            if content in seen:
                to_remove.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        deduplicated[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in to_remove
        )
    return deduplicated


def test_removes_duplicate_windows_and_merges_removed_ranges(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\nb\nc"),
        (5, "p\nq\nr\np\nq\nr\n"),
        (6, "A\nb\nc"),
        (7, None),
        (8, ""),
        (9, "\n\n\n\n"),
    ]
    assert sorted(
        remove_repeated_lines(spark.createDataFrame(rows, TEXTS_SCHEMA)).collect()
    ) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 10, 8, [(1, 5), (7, 9)]),
        (3, "a\nb\nz\nc\nd", 5, 0, []),
        (4, "", 3, 3, [(0, 2)]),
        (5, "p\nq\nr\n", 7, 3, [(3, 5)]),
        (6, "A\nb\nc", 3, 0, []),
        (7, None, 0, 0, []),
        (8, "", 1, 0, []),
        (9, "\n\n\n\n", 5, 0, []),
    ]


def test_skewed_windows_and_long_text_match_brute_force(crowded_spark):
    rng = random.Random(0)
    texts = {
        i: "\n".join(rng.choices("abcde ", k=rng.randrange(12))) for i in range(200)
    }
    texts[200] = "\n".join(f"own {number}\nx\ny\nz" for number in range(20_000))
    result_df = remove_repeated_lines(
        crowded_spark.createDataFrame(texts.items(), TEXTS_SCHEMA)
    )
    assert dict(
        result_df.select("doc_id", "text").collect()
    ) == deduplicate_lines_brute_force(texts)


def test_deduplicated_lines_query_matches_brute_force(spark, small_fleet):
    texts = dict(
        read_table(spark, small_fleet, "documents").select("doc_id", "text").collect()
    )
    actual = dict(
        deduplicated_lines(spark, small_fleet).select("doc_id", "text").collect()
    )
    assert actual == deduplicate_lines_brute_force(texts) != texts


def test_drop_repeated_lines_handles_null_ids_duplicate_rows_and_clashing_columns(
    any_spark,
):
    unchanged_rows = [
        (None, "a\nb\nc"),
        (1, "d\ne\nf"),
        (1, "d\ne\nf"),
        (2, " "),
        (3, None),
    ]
    rows = [*unchanged_rows, (4, "a\nb\nc\n"), (5, "d\ne\nf\ng")]
    documents = with_clashing_columns(any_spark.createDataFrame(rows, TEXTS_SCHEMA))
    result_df = drop_repeated_lines(documents)
    assert result_df.columns == documents.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        [*unchanged_rows, (5, "g")]
    )
    assert_clashing_columns_preserved(result_df.first())


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_lines(spark.createDataFrame([], TEXTS_SCHEMA)).collect() == []
    )
