"""License scanner tests. All notices and modified licenses here are synthetic."""

import itertools
import re
import textwrap
from unittest import mock

import pytest

from rotorwatch.llm.license_texts import (
    BSD_ADVERTISING_CLAUSE,
    BSD_DISCLAIMER,
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    MIT,
    MIT_DISCLAIMER,
    TEMPLATES,
    ZLIB,
    ZLIB_RESTRICTIONS,
    LicenseTemplate,
)
from rotorwatch.llm.licenses import (
    LICENSE_KEYWORD_PATTERN,
    MIN_SIMILARITY,
    LicenseScanner,
    scan_licenses,
)
from rotorwatch.llm.queries import read_table, stated_licenses
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    generate_words,
    with_clashing_columns,
)

TEXTS_SCHEMA = "doc_id long, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
scan = LicenseScanner(TEMPLATES, LICENSE_KEYWORD_PATTERN, MIN_SIMILARITY).scan


@pytest.mark.parametrize("words_around", [0, 1, 7, 40, 500])
def test_detects_every_template_regardless_of_surrounding_text(words_around):
    for seed, template in enumerate(TEMPLATES):
        padding = " ".join(generate_words(seed, words_around))
        [finding] = scan(text := f"{padding}\n{template.text}\n{padding}")
        assert (finding.license, finding.similarity) == (template.license, 1.0)
        assert text[finding.start : finding.end] == template.text.strip(".\n")


def test_detects_shortest_notices_appended_to_sample_documents(spark, small_fleet):
    texts = [row.text for row in read_table(spark, small_fleet, "documents").collect()]
    texts = [text for text in texts if not re.search(LICENSE_KEYWORD_PATTERN, text)]
    notices = [
        (template.text, template.license)
        for template in TEMPLATES
        if len(template.text) < 20
    ]
    notices.append(("Licensed under CC BY 4.0.", "CC-BY-4.0"))
    assert texts
    for text, (notice, license_id) in itertools.product(texts, notices):
        assert [finding.license for finding in scan(f"{text}\n{notice}")] == [
            license_id
        ]


def test_detects_short_notice_with_extra_word_despite_low_compression_saving():
    [finding] = scan("Licensed under the CC BY 4.0.")
    assert (finding.license, finding.added) == ("CC-BY-4.0", ["the"])


def test_skips_templates_with_no_compression_saving():
    with mock.patch("zstandard.ZstdCompressor", return_value=mock.Mock(compress=bytes)):
        no_compression_scanner = LicenseScanner(
            TEMPLATES, LICENSE_KEYWORD_PATTERN, MIN_SIMILARITY
        )
    assert no_compression_scanner.scan(MIT) == []
    assert [finding.license for finding in scan(MIT)] == ["MIT"]


def test_text_missing_every_fourth_word_passes_compression_filter():
    words = [f"w{i}" for i in range(39)] + ["license"]
    scanner = LicenseScanner(
        [LicenseTemplate("Own", " ".join(words))],
        LICENSE_KEYWORD_PATTERN,
        MIN_SIMILARITY,
    )
    [finding] = scanner.scan(" ".join(word for i, word in enumerate(words) if i % 4))
    assert finding.missing == words[::4]


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("RELEASED UNDER THE MIT LICENCE", ["MIT"]),
        (textwrap.indent(textwrap.fill(MIT, 30), "     * "), ["MIT"]),
        ("Shared under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        (
            "under the MIT License or the Apache License, Version 2.0",
            ["MIT", "Apache-2.0"],
        ),
        ("Do not copy. All rights reserved.", [ALL_RIGHTS_RESERVED]),
        ("All rights reserved. " * 300, [ALL_RIGHTS_RESERVED] * 300),
        ("This is not released under the MIT License.", []),
        ("Released under the XYZ License.", []),
        ("Apache License, Version 1.1", []),
        ("Licensed under CC BY-NC 1.0.", []),
        ("Licensed under CC BY-NC 3.0.", ["CC-BY-NC-3.0"]),
        ("Creative Commons Attribution-NoDerivs 2.5", ["CC-BY-ND-2.5"]),
        ("Creative Commons Attribution-NoDerivs 4.0", []),
        (
            "See https://creativecommons.org/licenses/by-nc-sa/3.0/de/",
            ["CC-BY-NC-SA-3.0"],
        ),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("# SPDX-License-Identifier: BSD-4-Clause", []),
        ("No rights reserved.", []),
        (MIT.replace("is hereby granted", "is not hereby granted"), []),
        ("She lost her license, and all her rights were reserved for later.", []),
    ],
    ids=range(19),
)
def test_classifies_notices_by_wording(text, licenses):
    assert [finding.license for finding in scan(text)] == licenses


@pytest.mark.parametrize(
    "expression, licenses",
    [
        ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        ("MIT or BSD-3-Clause", ["MIT", "BSD-3-Clause"]),
        (
            "((GPL-2.0+ WITH Some-exception) OR ISC) AND Zlib",
            ["GPL-2.0", "ISC", "Zlib"],
        ),
        ("Unheard-Of-1.0 OR CC-BY-NC-SA-4.0", ["CC-BY-NC-SA-4.0"]),
        ("Apache-1.1 AND GPL-1.0", []),
    ],
)
def test_detects_each_license_in_spdx_expression_with_offsets(expression, licenses):
    findings = scan(text := f"/* SPDX-License-Identifier: {expression}\n OR MPL-2.0 */")
    assert [finding.license for finding in findings] == licenses
    assert [text[finding.start : finding.end] for finding in findings] == licenses


def test_documentation_and_data_licenses_require_matching_version():
    notice = "Under the Open Government Licence v{} and the GNU Free Documentation License {}."
    findings = scan(notice.format("3.0", "1.3"))
    assert [finding.license for finding in findings] == ["OGL-UK-3.0", "GFDL-1.3"]
    assert scan(notice.format("2.0", "1.1")) == []


def test_reports_missing_and_added_words():
    [finding] = scan(
        BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE.replace("the copyright holder", "Acme Ltd")
    )
    assert finding.license == "BSD-3-Clause" and finding.saving > 0.3
    assert (finding.missing, finding.added) == (
        ["the", "copyright", "holder"],
        ["acme", "ltd"],
    )


def test_findings_span_full_license_texts():
    full_texts = [
        (template.license, template.text + template.ending)
        for template in TEMPLATES
        if template.ending
    ]
    findings = scan(text := "".join(full_text for _, full_text in full_texts))
    assert full_texts and {finding.similarity for finding in findings} == {1.0}
    assert [
        (finding.license, text[finding.start : finding.end]) for finding in findings
    ] == [(license_id, full_text.strip(".\n")) for license_id, full_text in full_texts]


@pytest.mark.parametrize("repeats", [1, 200])
def test_reports_terms_added_after_license_opening(repeats):
    [finding] = scan(MIT + "Users pay yearly fees. " * repeats + MIT_DISCLAIMER)
    assert (finding.missing, finding.added) == (
        [],
        ["users", "pay", "yearly", "fees"] * repeats,
    )
    assert finding.license == "MIT" and finding.similarity < 1


def test_detects_truncated_license_and_reports_missing_words():
    [finding] = scan(MIT + MIT_DISCLAIMER.partition("IN NO EVENT")[0])
    assert (finding.license, finding.missing[:3], finding.added) == (
        "MIT",
        ["in", "no", "event"],
        [],
    )


@pytest.mark.parametrize(
    "parts, licenses",
    [
        (
            [MIT, "The Software shall be used for Good, not Evil.", MIT_DISCLAIMER],
            ["JSON"],
        ),
        (
            [BSD_TWO_CLAUSES, BSD_ADVERTISING_CLAUSE, BSD_THIRD_CLAUSE, BSD_DISCLAIMER],
            ["BSD-4-Clause"],
        ),
        ([MIT, "Banks may not run it.", MIT_DISCLAIMER], []),
        ([MIT, "The Software shall not be used for profit.", MIT_DISCLAIMER], []),
        ([ZLIB, ZLIB_RESTRICTIONS.replace("must not claim", "may claim")], []),
        (
            [MIT, "Or take the Apache License, Version 2.0.", MIT_DISCLAIMER],
            ["MIT", "Apache-2.0"],
        ),
        (
            [
                MIT,
                MIT_DISCLAIMER.replace("CLAIM,", "CLAIM, INCLUDING BUT NOT LIMITED TO"),
            ],
            ["MIT"],
        ),
    ],
    ids=range(7),
)
def test_terms_after_license_opening_determine_classification(parts, licenses):
    assert [finding.license for finding in scan("".join(parts))] == licenses


def test_query_matches_regex_search(spark, small_fleet):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "rights reserved": ALL_RIGHTS_RESERVED,
    }
    license_by_phrase |= {
        "Public License, version 3": "GPL-3.0",
        "BY-NC 4.0": "CC-BY-NC-4.0",
    }
    expected = {
        row.doc_id: sorted(
            {
                license_by_phrase[phrase]
                for phrase in re.findall("|".join(license_by_phrase), row.text)
            }
        )
        for row in read_table(spark, small_fleet, "documents").collect()
    }
    assert (
        dict(stated_licenses(spark, small_fleet).drop("findings").collect()) == expected
    )


def test_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_text = "İ\U0001f600 " * 100_000 + "All rights reserved."
    rows = [(None, None), (1, ""), (2, long_text), (2, long_text), (3, "license")]
    documents_df = with_clashing_columns(spark.createDataFrame(rows, TEXTS_SCHEMA))
    result_rows = scan_licenses(documents_df.selectExpr("*", "1 AS licenses")).collect()
    assert [row.licenses for row in result_rows] == [
        [],
        [],
        [ALL_RIGHTS_RESERVED],
        [ALL_RIGHTS_RESERVED],
        [],
    ]
    assert result_rows[2].findings[0].start == 300_000
    assert_clashing_columns_preserved(result_rows[0])
    assert scan_licenses(documents_df.limit(0)).collect() == []


def test_custom_templates_must_match_keyword_pattern(spark):
    documents_df = spark.createDataFrame(
        [(1, "Note: for internal use only!")], TEXTS_SCHEMA
    )
    templates = [LicenseTemplate("Internal", "For internal use only")]
    assert scan_licenses(documents_df, templates, cues="internal").first().licenses == [
        "Internal"
    ]
    with pytest.raises(ValueError, match="Internal"):
        scan_licenses(documents_df, templates)
