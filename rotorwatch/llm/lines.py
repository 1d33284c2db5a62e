"""Deduplicate passages across a corpus using sliding windows of lines.

Only hashes and line numbers are shuffled to find duplicates. Each window's first occurrence is
found by aggregation, so even a passage shared by a third of the corpus shuffles one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rotorwatch.functions.evaluation import evaluate_once
from rotorwatch.functions.names import unique_column_name
from rotorwatch.llm.hashing import digest
from rotorwatch.operators.skew import join_lookup
from rotorwatch.validation import require_columns, require_positive
from rotorwatch.workspace import materialise

_WHITE_SPACE = " \t\n\v\f\r"
_SPANS_TYPE = "array<struct<first:int,last:int>>"


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove all but the first occurrence of any ``window_size`` consecutive lines from ``text``.

    Returns one row per input row, with its other columns, the remaining ``text``, the original line
    count ``n_lines``, the removed line count ``n_removed``, and the ``removed`` spans as zero-based
    ``first`` and ``last`` line numbers.

    Lines are split on line feeds and trimmed for comparison. Blank lines do not count towards a
    window, but are removed if they fall inside a duplicate one. Occurrences are ordered by
    ``doc_id`` (nulls first), then by line number. Every line covered by a later occurrence is
    removed, even within the same document. A text that is null or shorter than a window is
    unchanged, and one with all its lines removed becomes empty. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by
    their hash.
    """
    marked, spans_col = _mark_duplicate_spans(documents, window_size)
    n_removed = aggregate(
        spans_col, lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return marked.withColumns(
        {
            "text": _lines_outside_spans(spans_col),
            "n_lines": coalesce(array_size(split("text", "\n")), lit(0)),
            "n_removed": coalesce(n_removed, lit(0)),
            "removed": coalesce(spans_col, array().cast(_SPANS_TYPE)),
        }
    ).drop(spans_col)


def drop_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but omit the report columns and drop emptied documents."""
    marked, spans_col = _mark_duplicate_spans(documents, window_size)
    is_emptied = col(spans_col).isNotNull() & _is_blank(col("text"))
    return (
        marked.withColumn("text", evaluate_once(_lines_outside_spans(spans_col)))
        .filter(~is_emptied)
        .drop(spans_col)
    )


def _mark_duplicate_spans(
    documents: DataFrame, window_size: int
) -> tuple[DataFrame, str]:
    """Add a column of spans to remove (null if none) and return the DataFrame and column name."""
    require_columns(documents, ["doc_id", "text"])
    require_positive("window", window_size)
    key_col = unique_column_name("key", documents)
    spans_col = unique_column_name("spans", documents)
    spans = _merge_overlapping_windows(
        _find_duplicate_windows(materialise(_hash_line_windows(documents, window_size)))
    )
    keyed = documents.withColumn(key_col, _document_key())
    return (
        join_lookup(keyed, spans.toDF(key_col, spans_col), key_col, "left").drop(
            key_col
        ),
        spans_col,
    )


def _is_blank(text: Column) -> Column:
    return btrim(text, lit(_WHITE_SPACE)) == ""


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("version"))


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return each window's ``digest``, ``document`` key, and ``first`` and ``last`` line number."""

    def hash_line(line: Column, index: Column) -> Column:
        line_hash = digest(btrim(line, lit(_WHITE_SPACE)))
        return when(
            ~_is_blank(line), struct(index.alias("number"), line_hash.alias("content"))
        )

    lines = array_compact(transform(split("text", "\n"), hash_line))
    n_windows = greatest(array_size("lines") - (window_size - 1), lit(0))
    line_cols = [f"line{i}" for i in range(window_size)]
    shifted = (
        F.slice("lines", i + 1, n_windows).alias(name)
        for i, name in enumerate(line_cols)
    )
    return (
        documents.select(_document_key().alias("document"), lines.alias("lines"))
        .select("document", inline(arrays_zip(*shifted)))
        .select(
            digest(*(f"{name}.content" for name in line_cols)).alias("digest"),
            "document",
            col(line_cols[0])["number"].alias("first"),
            col(line_cols[-1])["number"].alias("last"),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = struct("document", "first")
    duplicate_digests = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("origin"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .drop("occurrences")
    )
    return join_lookup(windows, duplicate_digests, "digest").filter(
        position != col("origin")
    )


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into spans for each ``document``.

    Assumes that sorting windows by start line also sorts them by end line.
    """
    ordered = col("ordered")

    def is_span_start(window: Column, index: Column) -> Column:
        return coalesce(
            window["first"] > get(ordered, index - 1)["last"] + 1, lit(True)
        )

    def is_span_end(window: Column, index: Column) -> Column:
        return coalesce(
            get(ordered, index + 1)["first"] > window["last"] + 1, lit(True)
        )

    def build_span(first_window: Column, last_window: Column) -> Column:
        return struct(
            first_window["first"].alias("first"), last_window["last"].alias("last")
        )

    spans = zip_with(
        F.filter(ordered, is_span_start), F.filter(ordered, is_span_end), build_span
    )
    return (
        windows.groupBy("document")
        .agg(sort_array(collect_set(struct("first", "last"))).alias("ordered"))
        .select("document", spans)
    )


def _lines_outside_spans(spans_col: str) -> Column:
    """Return ``text`` without the lines covered by the spans in ``spans_col``."""
    spans = col(spans_col)

    def remove_spans(lines: Column) -> Column:
        prev_ends = array_prepend(spans["last"], -1)
        next_starts = array_append(spans["first"], array_size(lines))
        segments = zip_with(
            prev_ends, next_starts, lambda a, b: F.slice(lines, a + 2, b - a - 1)
        )
        return array_join(flatten(segments), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per span.
    cleaned_text = transform(array(split("text", "\n")), remove_spans)[0]
    return when(spans.isNull(), col("text")).otherwise(cleaned_text)
