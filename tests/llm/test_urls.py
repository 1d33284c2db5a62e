"""Tests for URL rule mining and classification. All URLs are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from rotorwatch.llm.queries import URL_LIST, url_verdicts
from rotorwatch.llm.urls import classify_urls, mine_rules
from tests.llm.corpora import assert_clashing_columns_preserved, with_clashing_columns

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"
URL_LIST_SCHEMA = "host string, path string, verdict string"


def make_labelled_urls(site_ids: range) -> list[tuple[str, str]]:
    """Build labelled URLs, blocking only those that contain both "free" and "pills"."""
    hosts = ("free", "shop", "news")
    paths = ("pills", "books", "maps")
    return [
        (
            f"https://{host}.site{n}.test/{path}/{n}",
            "block" if (host, path) == ("free", "pills") else "allow",
        )
        for host, path, n in itertools.product(hosts, paths, site_ids)
    ]


@pytest.fixture(scope="module")
def rules(spark):
    rows = make_labelled_urls(range(12)) + [(None, "block"), ("http://a.test", None)]
    rows += [("http://rare.test/", "block")] * 50
    return mine_rules(
        spark.createDataFrame(rows, LABELLED), min_urls=10, min_confidence=0.95
    )


@pytest.fixture(scope="module")
def no_rules(crowded_spark):
    return mine_rules(crowded_spark.createDataFrame([], LABELLED))


def test_keeps_only_non_redundant_rules_meeting_min_support_and_confidence(rules):
    assert {
        (*row.tokens, row.verdict, row.confidence, row.urls) for row in rules.collect()
    } == {
        ("host:free", "path:pills", "block", 1.0, 12),
        *((token, "allow", 1.0, 36) for token in ("host:shop", "host:news")),
        *((token, "allow", 1.0, 36) for token in ("path:books", "path:maps")),
    }


def test_mined_rules_classify_unseen_sites_unless_listed(spark, rules):
    expected = dict(make_labelled_urls(range(50, 53))) | {
        "https://free.site52.test/pills/52": "allow"
    }
    url_list = spark.createDataFrame(
        [("SITE52.test", "", "allow"), (None, "/", "block")], URL_LIST_SCHEMA
    )
    result_df = classify_urls(
        spark.createDataFrame(enumerate(expected), PAGES), url_list, rules, "block"
    )
    assert dict(result_df.select("url", "verdict").collect()) == expected


def test_parses_edge_case_urls_and_selects_longest_matching_entry(
    crowded_spark, no_rules
):
    expected = {
        "http://A.Example.ORG/en/12?x": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/a\nb#c": ("com", "/de/a\nb", "com/de/", "block"),
        "http://É.com:80/de/?u=http://org/": ("É.com:80", "/de/", None, "allow"),
        "://" + "a." * 20_000 + "org/": ("a." * 20_000 + "org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url) for url in expected] * 2
    pages = with_clashing_columns(crowded_spark.createDataFrame(rows, PAGES))
    url_list = crowded_spark.sql(URL_LIST)
    actual = classify_urls(
        pages.selectExpr("*", "1 AS verdict"), url_list, no_rules
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected
    assert len(actual) == len(rows)
    assert_clashing_columns_preserved(actual[0], but=["tokens"])


def test_many_constant_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"part{number}" for number in range(60))
    rows = [
        (f"http://spam.test/{path}/{n}", "block") for n in range(30)
    ] + make_labelled_urls(range(2))
    mined_rules = mine_rules(
        spark.createDataFrame(rows, LABELLED), min_urls=20
    ).collect()
    tokens = sorted(["host:spam", *(f"path:part{number}" for number in range(60))])
    assert sorted((*row.tokens, row.verdict) for row in mined_rules) == [
        (t, "block") for t in tokens
    ]


def test_nested_paths_with_mixed_labels_do_not_cause_combinatorial_explosion(spark):
    parts = [f"part{number}" for number in range(60)]
    rows = [
        (f"http://deep.test/{'/'.join(parts[:depth])}?{verdict}", verdict)
        for depth, verdict in itertools.product(range(61), ("allow", "block"))
    ]
    mined_rules = mine_rules(spark.createDataFrame(rows, LABELLED)).collect()
    assert {(*row.tokens, row.urls) for row in mined_rules} == {
        ("query:allow", 61),
        ("query:block", 61),
    }


@pytest.mark.parametrize("seed, min_confidence", [(0, 0.9), (1, 0.6)])
def test_rules_mined_from_long_urls_match_brute_force(any_spark, seed, min_confidence):
    rng = random.Random(seed)
    rows = []
    counts = Counter()
    for number in range(120):
        words = {"z", *rng.sample("abcdefghijk", rng.randint(6, 10))}
        words |= {"twin"} if "a" in words else set()
        verdict = (
            "block"
            if ("a" in words) ^ ("b" in words) ^ (rng.random() < 0.1)
            else "allow"
        )
        rows.append((f"http:///{'/'.join(sorted(words))}#{number}", verdict))
        tokens = sorted(f"path:{word}" for word in words)
        for size in range(1, len(tokens) + 1):
            counts.update(
                (itemset, verdict) for itemset in itertools.combinations(tokens, size)
            )

    def count_urls(tokens):
        return counts[tokens, "allow"] + counts[tokens, "block"]

    expected = [
        (
            list(tokens),
            verdict,
            confidence,
            support,
            min(tokens, key=lambda token: count_urls((token,))),
        )
        for (tokens, verdict), support in counts.items()
        if support >= 5
        and (confidence := support / count_urls(tokens)) >= min_confidence
        for subsets in [itertools.combinations(tokens, len(tokens) - 1)]
        if all(
            counts[subset, verdict] / count_urls(subset) < confidence
            for subset in subsets
            if subset
        )
    ]
    mined_rules = mine_rules(
        any_spark.createDataFrame(rows, LABELLED), min_confidence=min_confidence
    )
    assert expected and sorted(map(tuple, mined_rules.collect())) == sorted(expected)


def test_url_verdicts_query_prefers_url_list_and_falls_back_to_mined_rules(
    spark, small_fleet
):
    entries = spark.sql(URL_LIST).collect()
    rows = url_verdicts(spark, small_fleet).collect()
    for row in rows:
        matches = {
            host + path: verdict
            for host, path, verdict in entries
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        }
        assert row.rule == max(matches, key=len, default=None)
        assert row.verdict == matches.get(
            row.rule, row.verdict if row.tokens else "allow"
        )
    assert {row.verdict for row in rows if row.tokens} == {"allow", "block"}


def test_empty_input_returns_no_rows(spark, rules):
    pages = spark.createDataFrame([], PAGES)
    url_list = spark.createDataFrame([], URL_LIST_SCHEMA)
    assert classify_urls(pages, url_list, rules).collect() == []
