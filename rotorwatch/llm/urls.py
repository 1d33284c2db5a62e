"""Classify URLs using an allow/block list and association rules mined from labelled URLs.

FP-growth finds sets of URL tokens that predict a verdict with enough support and confidence. Each
rule is stored in an inverted index under its rarest token, so a URL is only checked against
candidate rules. All matching uses equi-joins on distinct URLs; the pages themselves are joined
only once, to the final result.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rotorwatch.functions.names import quoted
from rotorwatch.operators.skew import join_lookup, skew_join
from rotorwatch.validation import require_columns, require_positive
from rotorwatch.workspace import checkpoint, materialise

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_ARROW_SCHEMA = pa.schema(
    {
        "tokens": pa.list_(pa.string()),
        "verdict": pa.string(),
        "confidence": pa.float64(),
        "urls": pa.int64(),
        "anchor": pa.string(),
    }
)
# A conditional pattern base: URL counts keyed by remaining token ids (rarest first) and verdict.
_PatternBase = Counter[tuple[tuple[int, ...], str]]


def url_host(url: Column | str = "url") -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` up to the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str = "url") -> Column:
    """Extract the path, up to ``?`` or ``#``. It is empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str = "url") -> Column:
    """Extract distinct alphanumeric tokens, prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenise(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(tokenise(1, "host:"), tokenise(2, "path:"), tokenise(3, "query:"))
    )


def match_list(urls: DataFrame, filter_list: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches the list, with its ``rule`` and ``verdict``.

    Entries missing a ``host``, ``path`` or ``verdict`` are ignored. An entry matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match wins, and ties go to
    the blocking entry. Hosts and then paths are matched with joins, so the list can be any size.
    """
    require_columns(filter_list, ["host", "path", "verdict"])
    entries = checkpoint(
        filter_list.where(col("verdict").isin(ALLOW, BLOCK))
        .select(_ascii_lower(col("host")).alias("host"), "path", "verdict")
        .dropna()
    )
    max_depth = entries.agg(F.max(_host_depth(col("host")))).first()[0] or 1
    path_lengths = entries.select("host", length("path").alias("length")).distinct()
    depths = sequence(lit(1), least(_host_depth(col("whole")), lit(max_depth)))
    domains = (
        _distinct_urls(urls)
        .withColumn("whole", url_host())
        .withColumn("depth", explode(depths))
        .select("url", expr("substring_index(whole, '.', -depth)").alias("host"))
    )
    path_prefixes = join_lookup(domains, path_lengths, "host").select(
        "url", "host", left(url_path(), "length").alias("path")
    )
    rule = concat("host", "path")
    return (
        skew_join(path_prefixes, entries, ["host", "path"])
        .groupBy("url")
        .agg(F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 5,
) -> DataFrame:
    """Mine association rules from the distinct ``url`` and ``verdict`` pairs in ``labelled``.

    Each rule has ``tokens``, an ``anchor`` (its rarest token), a ``verdict``, a ``confidence`` and
    a support count, ``urls``, which must reach both ``min_urls`` and the ``min_support`` fraction
    of all examples. A rule is dropped if one with one fewer token has equal or higher confidence.

    All tokens of every URL are considered. A site whose URLs all share n tokens has 2 ** n frequent
    itemsets, so those that cannot produce a rule are pruned; see :func:`_grow_patterns`. Null URLs
    and unknown verdicts are ignored, and no rules are returned if there are no examples.
    """
    require_columns(labelled, ["url", "verdict"])
    require_positive("min_support", min_support)
    valid = (
        labelled.where(col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .dropna()
    )
    examples = materialise(valid.distinct())
    min_count = max(min_support * examples.count(), min_urls)

    occurrences = examples.withColumn("token", explode(url_tokens()))
    frequent_tokens = checkpoint(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("urls"))
        .where(col("urls") >= min_count)
    )
    transactions = (
        skew_join(occurrences, frequent_tokens, "token")
        .groupBy("url", "verdict")
        .agg(sort_array(collect_list(struct("urls", "token"))).alias("items"))
        .groupBy("items", "verdict")
        .count()
    )
    prefix_path = F.slice("items", col("place") + 2, array_size("items"))
    pattern_bases = (
        transactions.select("*", posexplode("items.token").alias("place", "anchor"))
        .groupBy("anchor", prefix_path.alias("commoner"), "verdict")
        .agg(F.sum("count").alias("count"))
    )
    rules = pattern_bases.groupBy("anchor").applyInArrow(
        lambda base: _mine_anchor_rules(base, min_count, min_confidence),
        from_arrow_schema(_RULE_ARROW_SCHEMA),
    )
    return _essential(checkpoint(rules))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that contains all ``tokens`` of a rule, with its best match.

    Rules are ranked by confidence, then by support; remaining ties go to the blocking rule.
    """
    tokenised = _distinct_urls(urls).withColumn("present", url_tokens())
    return (
        skew_join(tokenised.withColumn("anchor", explode("present")), rules, "anchor")
        .where(array_size(array_except("tokens", "present")) == 0)
        .groupBy("url")
        .agg(F.max(struct("confidence", "urls", "verdict", "tokens")).alias("best"))
        .select("url", "best.verdict", "best.tokens", "best.confidence")
    )


def classify_urls(
    pages: DataFrame, filter_list: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``tokens`` and ``confidence`` to every row.

    The list takes precedence, with ``rule`` set to the matching entry; see :func:`match_list`.
    Otherwise the best mined rule supplies the verdict, ``tokens`` and ``confidence``. Unmatched
    URLs, including those that are null or have no ``://``, get the ``default`` verdict. Duplicate
    rows get the same result, and empty input produces no rows.
    """
    require_columns(pages, ["url"])
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, got {default!r}")
    list_matches = match_list(pages, filter_list).withColumnRenamed("verdict", "listed")
    verdicts = list_matches.join(match_rules(pages, rules), "url", "full").select(
        "url",
        "rule",
        coalesce("listed", "verdict").alias("verdict"),
        *(
            when(col("rule").isNull(), col(c)).alias(c)
            for c in ("tokens", "confidence")
        ),
    )
    base_pages = pages.drop("host", "path", *verdicts.columns[1:])
    return join_lookup(base_pages, verdicts, "url", "left").select(
        *map(quoted, base_pages.columns),
        url_host().alias("host"),
        url_path().alias("path"),
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
        "tokens",
        "confidence",
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_depth(host: Column) -> Column:
    return array_size(split(host, r"\."))


def _distinct_urls(urls: DataFrame) -> DataFrame:
    return urls.select("url").dropna().distinct()


def _mine_anchor_rules(
    rows: pa.Table, min_count: float, min_confidence: float
) -> pa.Table:
    """Mine the rules that meet ``min_confidence`` from one anchor's conditional pattern base."""
    anchor = rows["anchor"][0].as_py()
    paths = [
        [(item["urls"], item["token"]) for item in path.as_py()]
        for path in rows["commoner"]
    ]
    items = sorted({item for path in paths for item in path})
    item_ids = {item: item_id for item_id, item in enumerate(items)}
    base: _PatternBase = Counter()
    for path, label, count in zip(
        paths, rows["verdict"].to_pylist(), rows["count"].to_pylist()
    ):
        base[tuple(item_ids[item] for item in path), label] = count
    rules = [
        (
            sorted([anchor, *(items[item_id][1] for item_id in itemset)]),
            verdict,
            confidence,
            n_positive,
            anchor,
        )
        for verdict in (ALLOW, BLOCK)
        for itemset, n_positive, n_negative in _grow_patterns(
            (), base, verdict, min_count, {}
        )
        if (confidence := n_positive / (n_positive + n_negative)) >= min_confidence
    ]
    return pa.Table.from_struct_array(pa.array(rules, pa.struct(_RULE_ARROW_SCHEMA)))


def _grow_patterns(
    itemset: tuple[int, ...],
    base: _PatternBase,
    verdict: str,
    min_count: float,
    seen: dict[tuple, int],
) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Yield ``itemset`` and its extensions, each with its positive and negative URL counts.

    ``itemset`` holds the tokens added to the anchor; negatives are URLs with the other verdict.
    A token that excludes no negatives cannot raise the confidence of this itemset or any superset,
    so pruning there loses no rules. The most frequent tokens are visited first, so every subset is
    already in ``seen`` with its negative count, unless the search stopped at that subset.
    """
    n_positive = sum(count for (_, label), count in base.items() if label == verdict)
    n_negative = base.total() - n_positive
    subsets = (itemset[:index] + itemset[index + 1 :] for index in range(len(itemset)))
    if n_positive < min_count or any(
        seen.get(subset, 0) <= n_negative for subset in subsets
    ):
        return
    yield itemset, n_positive, n_negative
    if not n_negative:
        return
    seen[itemset] = n_negative
    pattern_bases: dict[int, _PatternBase] = defaultdict(Counter)
    for (path, label), count in base.items():
        for index, token in enumerate(path):
            pattern_bases[token][path[index + 1 :], label] += count
    for token in sorted(pattern_bases, reverse=True):
        yield from _grow_patterns(
            (*itemset, token), pattern_bases.pop(token), verdict, min_count, seen
        )


def _essential(rules: DataFrame) -> DataFrame:
    """Drop redundant rules, keeping only those in which every token raises the confidence."""
    subset_rules = rules.select(
        col("tokens").alias("rest"), "verdict", col("confidence").alias("without")
    )
    return checkpoint(
        rules.withColumn("token", explode("tokens"))
        .withColumn("rest", array_remove("tokens", col("token")))
        .join(subset_rules, ["rest", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(F.max("without").alias("without"))
        .where(col("without").isNull() | (col("without") < col("confidence")))
        .drop("without")
    )
