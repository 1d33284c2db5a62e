"""Normalise and pre-tokenize text into the words within which BPE merges are applied.

The steps are read from the tokenizer config. Recently added Unicode characters can be letters or
marks in one version and unassigned in another, so the few texts that contain them fall back to the
much slower ``tokenizers`` library, which has the Unicode tables the vocabulary was built with.
"""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

# Split pattern of the ByteLevel pre-tokenizer when the config enables ``use_regex``.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Split pattern for vocabularies with end-of-word suffixes. Matches never contain or depend on
# whitespace.
_SPACELESS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
# Latin and Cyrillic letters and common punctuation. NFC normalisation leaves them unchanged, and
# Arrow classifies and lowercases them the same way as the ``tokenizers`` library.
_PLAIN_TEXT_PATTERN = (
    "^[\t\n\r -~\xa1-\u012f\u0131-\u017f\u0400-\u045f\u2010-\u2027\u20ac]*$"
)
_LOWER_CASE = {"type": "Lowercase"}
_STEPS_FOR_PLAIN_TEXT = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWER_CASE,
)
_NON_LATIN_PATTERN = re.compile("[^\0-ſ]")


class PreTokenizer:
    """Apply a config's ``normalizer`` and ``pre_tokenizer``, rejecting unsupported steps."""

    def __init__(self, config: dict):
        self._steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        normaliser_steps = _flatten_steps(config["normalizer"])
        self._normalisers = [_build_normaliser(step) for step in normaliser_steps]
        self._pattern = regex.compile(
            _get_pre_tokenizer_pattern(_flatten_steps(config["pre_tokenizer"]))
        )
        self._library = None
        self._lowers = _LOWER_CASE in normaliser_steps
        self._cuts_in_bulk = self._pattern.pattern == _SPACELESS_PATTERN and all(
            step in _STEPS_FOR_PLAIN_TEXT for step in normaliser_steps
        )

    def are_plain(self, texts: pa.Array) -> np.ndarray:
        """Flag the texts that can be pre-split on whitespace and passed to :meth:`plain_words`."""
        if not self._cuts_in_bulk:
            return np.zeros(len(texts), bool)
        return np.array(
            pc.match_substring_regex(texts, _PLAIN_TEXT_PATTERN).fill_null(False)
        )

    def plain_words(self, texts: pa.Array) -> pa.ListArray:
        """Run a vectorised :meth:`words` on plain texts. The result may include empty strings."""
        normalised = pc.utf8_lower(texts) if self._lowers else texts
        is_one_word = pc.utf8_is_alpha(normalised)
        texts_to_split = pc.if_else(is_one_word, None, normalised)
        delimited = pc.replace_substring_regex(
            texts_to_split, _SPACELESS_PATTERN, r"\0 "
        )
        return pc.ascii_split_whitespace(pc.coalesce(delimited, normalised))

    def words(self, text: str) -> list[str]:
        """Normalise ``text`` and split it into words, without byte-level encoding."""
        if not all(map(_is_unicode_stable, set(_NON_LATIN_PATTERN.findall(text)))):
            return self._words_by_library(text)
        for normalise in self._normalisers:
            text = normalise(text)
        return self._pattern.findall(text, concurrent=False)

    def _words_by_library(self, text: str) -> list[str]:
        if self._library is None:
            empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            self._library = tokenizers.Tokenizer.from_str(
                json.dumps(self._steps | empty_model)
            )
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [token_bytes(pre_token).decode() for pre_token, _ in pre_tokens]


@cache
def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to their own code points. Other bytes use U+0100 onwards.
    """
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + invisible.index(byte) if byte in invisible else byte): byte
        for byte in range(256)
    }


def token_bytes(token: str) -> bytes:
    """Decode a byte-level token, or UTF-8 encode it if it has characters outside the alphabet."""
    alphabet = byte_alphabet()
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )


@cache
def _is_unicode_stable(character: str) -> bool:
    """Return whether the character is treated the same in every Unicode version since 3.2."""
    category = unicodedata.category(character)
    is_plain_symbol = category[0] == "S" and not unicodedata.decomposition(character)
    return is_plain_symbol or "Cn" != category == unicodedata.ucd_3_2_0.category(
        character
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None or step["type"] != "Sequence":
        return [step] if step else []
    children = step.get("normalizers") or step.get("pretokenizers") or []
    return [leaf for child in children for leaf in _flatten_steps(child)]


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, so capital sigma never becomes final sigma."""
    return text.replace("Σ", "σ").lower()


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": pattern, "content": replacement}:
            compiled = regex.compile(
                pattern.get("Regex") or regex.escape(pattern["String"])
            )
            return partial(
                compiled.sub, replacement.replace("\\", r"\\"), concurrent=False
            )
    raise ValueError(f"unsupported normalizer: {step['type']}")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {[step['type'] for step in steps]}")
