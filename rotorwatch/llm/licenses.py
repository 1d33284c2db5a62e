"""Detect license statements using dictionary-based compression.

A block of text that contains a template compresses much better with that template as a dictionary.
Blocks around license keywords are therefore compressed with each template as a raw zstandard
dictionary, and templates that save enough bytes are ranked by their saving. Words are first encoded
as fixed-length hashes, so short tokens such as "CC BY 4.0" are detected as reliably as long words.
Compression cannot distinguish "may" from "may not", so each candidate is then aligned with the
block word by word, and accepted only if the differences are few and do not change the meaning.

Documents are scanned independently, without a shuffle, and only those with a keyword leave the JVM.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    make_valid_utf8,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from rotorwatch.llm.license_texts import TEMPLATES, LicenseTemplate
from rotorwatch.validation import require_columns

# Nearly every license statement contains one of these stems. Valid as a Python and a Java regex.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|rights|copyright|permission|redistribut|domain|commons|\bcc(?:0|\b)"
)
MIN_SIMILARITY = 0.85
# Adding or removing one of these words changes the license or negates the statement.
DECISIVE_WORDS = frozenset(
    {"no", "not", "never", "neither", "nor", "lesser", "library", "affero"}
    | {"nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"}
)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
_NEGATION_PATTERN = re.compile(r"(?i)\b(?:not|never|no\s+longer)\s+(?:\w+\s+){0,3}$")
_NEGATION_LOOKBACK_CHARS = 80
# An SPDX tag with a compound expression, in which identifiers and operators alternate.
_SPDX_EXPRESSION_PATTERN = re.compile(
    r"(?i)(SPDX-License-Identifier:)[ \t(]*+[\w.+-]++(?:[ \t)]++(?:AND|OR|WITH)[ \t(]++[\w.+-]++)+"
)
_SPDX_TERM_PATTERN = re.compile(r"[\w.+-]+")
_BLOCK_WORDS = 128
_WORD_HASH_BYTES = 24
# A hash found in the dictionary saves its length minus about four bytes; this leaves a wide margin.
_MIN_BYTES_SAVED_PER_WORD = 14
# Consecutive matching words needed to tell a license's ending from generic legal boilerplate.
_NGRAM_SIZE = 8
_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "saving": pa.float64(),
        "similarity": pa.float64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan each ``text`` in full and add the sorted ``licenses`` detected and their ``findings``.

    A finding contains the ``license``, zero-based ``start`` and ``end`` character offsets, the
    compression ``saving`` in bytes per template byte, the word-level ``similarity``, and the
    ``missing`` and ``added`` words. Case, punctuation and layout are ignored. A match is rejected
    if the text lacks the template's version or name, differs in one of ``DECISIVE_WORDS``, or has a
    negation just before it. Overlapping findings are resolved by the most matching words, then by
    compression rank. Each known license in an SPDX expression, such as ``MIT OR Apache-2.0``, is a
    separate finding; the operators between them are not reported.

    If the text also includes the template's ``ending``, the finding is extended to cover the
    matched part and compared with the full license. Inserted terms or a truncated ending may then
    lower its similarity below ``min_similarity``; it is rejected only if an essential word differs.

    Every template must match the ``cues`` keyword regex. A null or empty text yields empty lists.
    Rows are scanned independently, so ids, duplicate rows and empty input need no special handling.
    """
    require_columns(documents, ["text"])
    templates = tuple(templates)
    if undetectable := sorted(
        {t.license for t in templates if not re.search(cues, t.text)}
    ):
        raise ValueError(
            f"no cue would lead to these templates: {', '.join(undetectable)}"
        )

    @arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues, min_similarity)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py() or "") for text in texts],
                pa.list_(_FINDING_TYPE),
            )

    candidate_text = when(col("text").rlike(cues), make_valid_utf8("text"))
    return documents.withColumn("findings", find_licenses(candidate_text)).withColumn(
        "licenses", sort_array(array_distinct("findings.license"))
    )


class Finding(NamedTuple):
    """A verified license match; see :func:`scan_licenses`."""

    license: str
    start: int
    end: int
    saving: float
    similarity: float
    missing: list[str]
    added: list[str]


class _Alignment(NamedTuple):
    """An alignment of a template with a block's words from ``first`` to ``stop`` (exclusive)."""

    first: int
    stop: int
    missing: list[str]
    added: list[str]

    @property
    def agreeing(self) -> int:
        return self.stop - self.first - len(self.added)

    @property
    def differing(self) -> int:
        return len(self.missing) + len(self.added)

    @property
    def similarity(self) -> float:
        return 2 * self.agreeing / (2 * self.agreeing + self.differing)


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _iter_ngrams(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(_NGRAM_SIZE)))


def _align(
    template_words: list[str], words: list[str], low: int, high: int
) -> _Alignment:
    matcher = SequenceMatcher(None, template_words, words[low:high], autojunk=False)
    index_map = {
        a + i: low + b + i
        for a, b, n in matcher.get_matching_blocks()
        for i in range(n)
    }
    matched_indices = set(index_map.values())
    first = min(matched_indices)
    stop = max(matched_indices) + 1
    missing = [
        word for index, word in enumerate(template_words) if index not in index_map
    ]
    added = [
        words[index] for index in range(first, stop) if index not in matched_indices
    ]
    return _Alignment(first, stop, missing, added)


def _build_text_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    # Fast mode stores raw literals. Entropy coding them would mask the few bytes a notice saves.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=7,
        hash_log=16,
        window_log=20,
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _hash_word(word: str) -> bytes:
    return blake2b(word.encode(), digest_size=_WORD_HASH_BYTES).digest()


def _build_block_compressor(words: Sequence[str]) -> zstandard.ZstdCompressor:
    dictionary = b"".join(map(_hash_word, ["", *words, ""]))
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    # Faster strategies skip ahead in unmatched text and would miss a short notice.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT,
        target_length=_WORD_HASH_BYTES // 2,
        min_match=6,
        search_log=6,
        hash_log=14,
        chain_log=16,
        window_log=20,
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class _CompiledTemplate:
    """A tokenized template, with compressors that use its text and word hashes as dictionaries."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        self.data = " ".join(self.words).encode()
        self.compress = _build_text_compressor(b" " + self.data + b" ").compress
        self.compress_block = _build_block_compressor(self.words).compress
        name_words = {
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.license)
        }
        versions = {word for word in self.words if word.removeprefix("v")[:1].isdigit()}
        self._essential = DECISIVE_WORDS | name_words | versions
        full_template = LicenseTemplate(
            template.license, f"{template.text} {template.ending}"
        )
        self.whole = _CompiledTemplate(full_template) if template.ending else None

    def least_saving(self, min_similarity: float) -> int:
        """Return the minimum bytes saved on a block that meets ``min_similarity``."""
        max_missing = int(
            round(len(self.words) * (2 - 2 * min_similarity) / (2 - min_similarity), 6)
        )
        return _MIN_BYTES_SAVED_PER_WORD * max(1, len(set(self.words)) - max_missing)

    def alignments(
        self, words: list[str], min_similarity: float
    ) -> Iterator[_Alignment]:
        """Yield every span of ``words`` that matches the template, longest exact match first."""
        matcher = SequenceMatcher(None, self.words, words, autojunk=False)
        margin = int(2 * len(self.words) * (1 - min_similarity))
        pending_ranges = [(0, len(words))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            anchor = matcher.find_longest_match(0, len(self.words), low, high)
            if anchor.size < min(2, len(self.words)):
                continue
            offset = anchor.b - anchor.a
            window = max(low, offset - margin), min(
                high, offset + len(self.words) + margin
            )
            alignment = _align(self.words, words, *window)
            if alignment.similarity >= min_similarity and self.is_harmless(alignment):
                yield alignment
                pending_ranges += [(low, alignment.first), (alignment.stop, high)]
            else:
                pending_ranges += [(low, anchor.b), (anchor.b + anchor.size, high)]

    def quoted_ending(self, words: list[str], low: int) -> tuple[int, int] | None:
        """Return the end offsets of the ending's first match in the full license and ``words``."""
        ending = self.whole.words[len(self.words) :]
        ngram_offsets = {
            ngram: offset for offset, ngram in enumerate(_iter_ngrams(ending))
        }
        for first, ngram in enumerate(_iter_ngrams(words[low:]), low):
            if ngram in ngram_offsets:
                suffix = ending[ngram_offsets[ngram] :]
                window = words[first : first + 2 * len(suffix)]
                matches = SequenceMatcher(
                    None, suffix, window, autojunk=False
                ).get_matching_blocks()
                # Ignore one- or two-word matches, which occur by chance in text after the license.
                a, b, size = [match for match in matches if match.size > 2][-1]
                return (
                    len(self.words) + ngram_offsets[ngram] + a + size,
                    first + b + size,
                )
        return None

    def is_harmless(self, alignment: _Alignment) -> bool:
        # Disclaimers may add or omit "including but not limited to", which is not a negation.
        missing, added = (
            " ".join(words).replace("not limited", "").split()
            for words in (alignment.missing, alignment.added)
        )
        return self._essential.isdisjoint(missing) and DECISIVE_WORDS.isdisjoint(added)


class _TemplateMatch(NamedTuple):
    """A finding and its template. When matches overlap, the lowest ``precedence`` value is kept."""

    precedence: tuple[int, float]
    finding: Finding
    wording: _CompiledTemplate


class LicenseScanner:
    """Scans texts for license statements, reusing compiled templates within a Spark task."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, min_similarity: float
    ):
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._cues = re.compile(cues)
        self._min_similarity = min_similarity
        self._unaided = _build_text_compressor(bytes(8)).compress
        self._unaided_block = _build_block_compressor([]).compress
        self._codes = {
            word: _hash_word(word) for t in self._wordings for word in t.words
        }
        self._least_savings = [t.least_saving(min_similarity) for t in self._wordings]
        self._overlap = 2 * max((len(t.words) for t in self._wordings), default=0)
        # The longest gap bounds a word's distance from a keyword. Double it for indented comments.
        gaps = (len(gap) for t in templates for gap in self._cues.split(t.text) if gap)
        self._margin = 2 * max(gaps, default=0)

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in ``text``, ordered by position."""
        matches = [
            match for block in self._blocks(text) for match in self._confirm(block)
        ]
        ranked = [*self._in_expressions(text), *_sort_by_precedence(matches)]
        covered_mask = bytearray(len(text) if ranked else 0)
        selected = []
        for _, finding, template in ranked:
            if not any(covered_mask[finding.start : finding.end]):
                covered_mask[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                selected.append((finding, template))
        findings, limit = [], len(text)
        for finding, template in sorted(selected, key=lambda pair: -pair[0].start):
            if template.whole:
                finding, limit = (
                    self._completed(finding, template, text, limit),
                    finding.start,
                )
            if finding and not _is_negated(text, finding.start):
                findings.append(finding)
        return findings[::-1]

    def _completed(
        self, finding: Finding, template: _CompiledTemplate, text: str, limit: int
    ) -> Finding | None:
        """Extend ``finding`` over any ending matched before ``limit``; return None if rejected."""
        block = list(_WORD_PATTERN.finditer(text, finding.start, limit))
        words = [_normalize_word(word[0]) for word in block]
        end_offsets = template.quoted_ending(
            words, len(_WORD_PATTERN.findall(text, finding.start, finding.end))
        )
        if not end_offsets:
            return finding
        full_template, (template_stop, stop) = template.whole, end_offsets
        alignment = _align(full_template.words[:template_stop], words, 0, stop)
        if not full_template.is_harmless(alignment):
            return None
        alignment = alignment._replace(
            missing=alignment.missing + full_template.words[template_stop:]
        )
        return self._finding(full_template, alignment, block, words)

    def _in_expressions(self, text: str) -> Iterator[_TemplateMatch]:
        """Match each identifier in an SPDX expression as a separate block prefixed with the tag."""
        for expression in _SPDX_EXPRESSION_PATTERN.finditer(text):
            tag = list(_WORD_PATTERN.finditer(text, *expression.span(1)))
            for term in list(
                _SPDX_TERM_PATTERN.finditer(text, expression.end(1), expression.end())
            )[::2]:
                block = [*tag, *_WORD_PATTERN.finditer(text, *term.span())]
                for match in _sort_by_precedence(self._confirm(block)):
                    yield match._replace(
                        finding=match.finding._replace(start=term.start())
                    )

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield blocks of words near keywords, overlapping so each statement fits in one block."""
        regions: list[list[int]] = []
        for keyword in self._cues.finditer(text):
            if not regions or keyword.start() - self._margin > regions[-1][1]:
                regions.append([max(0, keyword.start() - self._margin), 0])
            regions[-1][1] = keyword.end() + self._margin
        for start, end in regions:
            words = list(_WORD_PATTERN.finditer(text, start, end))
            for first in range(0, max(1, len(words) - self._overlap), _BLOCK_WORDS):
                yield words[first : first + _BLOCK_WORDS + self._overlap]

    def _winners(self, words: list[str]) -> list[_CompiledTemplate]:
        """Return templates that save enough bytes on a block, by descending saving per word."""
        # Skip out-of-vocabulary words, which cost the same under every dictionary.
        hashes = b"".join(self._codes.get(word, b"") for word in words)
        data = hashes + bytes(64 + len(hashes) // 32)
        baseline_size = len(self._unaided_block(data))
        savings = {
            template: bytes_saved / len(template.words)
            for template, min_saving in zip(self._wordings, self._least_savings)
            if (bytes_saved := baseline_size - len(template.compress_block(data)))
            >= min_saving
        }
        return sorted(savings, key=savings.get, reverse=True)

    def _saving(self, template: _CompiledTemplate, words: list[str]) -> float:
        """Return the bytes saved by compressing ``words`` with the template, per template byte."""
        # Append compressible padding, since zstandard stores barely compressible blocks raw.
        data = f" {' '.join(words)} ".encode() + bytes(64 + len(words))
        return (len(self._unaided(data)) - len(template.compress(data))) / len(
            template.data
        )

    def _finding(
        self,
        template: _CompiledTemplate,
        alignment: _Alignment,
        block: list[re.Match],
        words: list[str],
    ) -> Finding:
        span = block[alignment.first].start(), block[alignment.stop - 1].end()
        # Compress only the matched span, because zstandard skips ahead in unmatched text.
        saving = self._saving(template, words[alignment.first : alignment.stop])
        return Finding(
            template.license,
            *span,
            saving,
            alignment.similarity,
            alignment.missing,
            alignment.added,
        )

    def _confirm(self, block: list[re.Match]) -> Iterator[_TemplateMatch]:
        """Yield the verified matches in a block, each with its precedence."""
        words = [_normalize_word(word[0]) for word in block]
        for template in self._winners(words):
            for alignment in template.alignments(words, self._min_similarity):
                finding = self._finding(template, alignment, block, words)
                precedence = alignment.differing - alignment.agreeing, -finding.saving
                yield _TemplateMatch(precedence, finding, template)


def _sort_by_precedence(matches: Iterable[_TemplateMatch]) -> list[_TemplateMatch]:
    return sorted(matches, key=lambda match: match.precedence)


def _is_negated(text: str, start: int) -> bool:
    return bool(
        _NEGATION_PATTERN.search(text, max(0, start - _NEGATION_LOOKBACK_CHARS), start)
    )
