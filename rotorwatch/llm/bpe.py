"""Byte-pair encoding (BPE) and decoding, compatible with the ``tokenizers`` library.

No shuffle is needed. Each task processes a few megabytes of text at a time, merges each distinct
word once with :mod:`rotorwatch.llm.merge_tree`, and yields a batch of about the same size.
"""

import base64
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from rotorwatch.functions.names import quoted
from rotorwatch.llm.arrays import (
    to_list_array,
    get_lengths,
    offsets,
    slice_by_weight,
    then_releasing_memory,
)
from rotorwatch.llm.merge_tree import MergeTable
from rotorwatch.llm.words import PreTokenizer, byte_alphabet, token_bytes
from rotorwatch.validation import require_columns

# Number of text bytes, or tokens, that a task processes at a time.
BATCH_SIZE = 2 << 20


class Tokenizer:
    """A byte-level BPE tokenizer from a ``tokenizers`` JSON file, with optional end-of-word suffix.

    No special tokens are added around a text, and the truncation and padding settings are ignored.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        _validate_tokenizer_options(config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner = np.array([vocab[char] for char in byte_alphabet()], np.int32)
        self._final = np.array(
            [vocab[char + suffix] for char in byte_alphabet()], np.int32
        )
        self._cutter = PreTokenizer(config)
        self._whole_words = (
            _build_decode_table(vocab, token_bytes)
            if model.get("ignore_merges")
            else None
        )

        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._any_added = "|".join(map(_escape_arrow_regex, longest_first))

        self._spells_bytes = config["decoder"] is not None
        to_bytes = token_bytes if self._spells_bytes else str.encode
        self._spellings = _build_decode_table(vocab | self._added, to_bytes)
        self._special = [token["id"] for token in added_tokens if token["special"]]

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a tokenizer from a local JSON file. Executors do not need access to the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_ranks(
        cls,
        path: str | Path,
        pattern: str,
        special_tokens: Mapping[str, int] | None = None,
    ) -> "Tokenizer":
        """Load a local ``tiktoken`` rank file, using the regex ``pattern`` to match words.

        Rank files have no merge list. Two tokens merge if their concatenation is also a token, at
        that token's rank. A word that is already in the vocabulary is encoded as a single token.
        """
        byte_to_char = {byte: char for char, byte in byte_alphabet().items()}
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        vocab = {
            "".join(map(byte_to_char.get, base64.b64decode(data))): int(rank)
            for data, rank in lines
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(vocab, key=vocab.get)
            for split_at in range(1, len(token))
            if token[:split_at] in vocab and token[split_at:] in vocab
        ]
        pre_tokenizers = [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": False,
                "use_regex": False,
            },
        ]
        special_items = (special_tokens or {}).items()
        return cls(
            {
                "model": {
                    "type": "BPE",
                    "vocab": vocab,
                    "merges": merges,
                    "ignore_merges": True,
                },
                "added_tokens": [
                    {"content": c, "id": n, "special": True} for c, n in special_items
                ],
                "normalizer": None,
                "pre_tokenizer": {"type": "Sequence", "pretokenizers": pre_tokenizers},
                "decoder": {"type": "ByteLevel"},
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null."""
        texts = texts.cast(pa.string())
        is_plain = self._cutter.are_plain(texts)
        if self._added and is_plain.any():
            has_added_token = pc.match_substring_regex(texts, self._any_added)
            is_plain &= ~np.array(has_added_token.fill_null(False))
        plain_texts = texts.filter(is_plain)
        other_texts = texts.filter(~is_plain)
        encoded = pa.concat_arrays(
            [self._encode_each(other_texts), self._encode_plain(plain_texts)]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def decode(
        self, token_ids: pa.Array, skip_special_tokens: bool = False
    ) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids.

        If no decoder is configured, the raw token strings are joined with spaces.
        """
        unknown_id = len(self._spellings) - 1
        ids = (
            pc.list_flatten(token_ids)
            .fill_null(unknown_id)
            .to_numpy()
            .clip(-1, unknown_id)
        )
        is_decodable = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        is_decodable[self._special] = not skip_special_tokens
        keep_mask = is_decodable[ids]
        counts = np.diff(offsets(keep_mask)[offsets(get_lengths(token_ids))])
        tokens = to_list_array(self._spellings.take(ids[keep_mask]), counts)
        if not self._spells_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        """Encode without a Python loop, pre-tokenizing only distinct whitespace-delimited segments."""

        def encode_segments(segments: pa.Array) -> pa.ListArray:
            return _encode_parts(self._cutter.plain_words(segments), self._merge)

        return _encode_parts(pc.ascii_split_whitespace(texts), encode_segments)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        added_ids: list[int] = []
        words = [self._words(text.as_py() or "", added_ids) for text in texts]
        dict_array = (
            pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
        )
        indices = dict_array.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(dict_array.dictionary) + np.arange(len(added_ids))
        added_id_lists = to_list_array(
            np.array(added_ids, np.int32), np.ones(len(added_ids), int)
        )
        ids_by_word = pa.concat_arrays(
            [self._merge(dict_array.dictionary), added_id_lists]
        ).take(indices)
        return _concat_lists(ids_by_word, np.fromiter(map(len, words), int))

    def _words(self, text: str, added_ids: list[int]) -> pa.Array:
        """Split text into words. Added tokens become null; their ids are appended to ``added_ids``."""
        first, *rest = self._around_added.split(text)
        words = self._cutter.words(first)
        for token, following_text in zip(rest[::2], rest[1::2]):
            added_ids.append(self._added[token])
            words += [None, *self._cutter.words(following_text)]
        return pa.array(words, pa.string())

    def _merge(self, words: pa.Array) -> pa.ListArray:
        lengths = get_lengths(words)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        symbols = self._inner[data]
        word_ends = np.cumsum(lengths[lengths > 0]) - 1
        symbols[word_ends] = self._final[data[word_ends]]
        merged = to_list_array(*self._merges.apply(symbols, lengths))
        if self._whole_words is None:
            return merged
        vocab_ids = pc.index_in(words.cast(pa.binary()), self._whole_words)
        is_token = pc.and_(vocab_ids.is_valid(), pa.array(lengths > 0))
        return pc.if_else(
            is_token, to_list_array(vocab_ids, np.ones(len(vocab_ids), int)), merged
        )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Replace ``text`` with its untruncated ``token_ids``, keeping all rows and other columns.

    ``with_decoded`` also adds the round-tripped text as ``decoded``, in the same pass. Null or empty
    text has no tokens. Special token strings in the text are encoded as those tokens. Among pairs
    of equal rank, the leftmost merges first. Invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so ids, duplicate rows and empty tables need no special handling.
    """
    require_columns(documents, ["text"])
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = tokenizer_bc.value.encode(texts)
        return (
            [token_ids, tokenizer_bc.value.decode(token_ids)]
            if with_decoded
            else [token_ids]
        )

    added_ddl = "token_ids array<int>" + ", decoded string" * with_decoded
    return _replace(documents, "text", make_valid_utf8("text"), added_ddl, encode_batch)


def decode(
    rows: DataFrame, tokenizer: Tokenizer, skip_special_tokens: bool = False
) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, keeping all rows and other columns.

    A null or empty list decodes to an empty string; see also :meth:`Tokenizer.decode`.
    """
    require_columns(rows, ["token_ids"])
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        return [tokenizer_bc.value.decode(token_ids, skip_special_tokens)]

    return _replace(rows, "token_ids", col("token_ids"), "text string", decode_batch)


def _replace(
    rows: DataFrame,
    name: str,
    input_col: Column,
    added_ddl: str,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Replace a column with those in ``added_ddl``, in smaller batches than a scalar UDF allows."""
    added_fields = StructType.fromDDL(added_ddl)
    passthrough_cols = rows.drop(name, *added_fields.names).columns
    input_df = rows.select(input_col, *map(quoted, passthrough_cols)).toDF(
        *(f"_{n}" for n in range(len(passthrough_cols) + 1))
    )

    @then_releasing_memory
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(get_lengths(batch[0]), BATCH_SIZE):
                values, *passthrough_arrays = batch[chunk].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *batch_fn(values)], schema.names
                )

    schema = StructType([*input_df.schema[1:], *added_fields])
    return input_df.mapInArrow(transform_batches, schema).toDF(
        *passthrough_cols, *added_fields.names
    )


def _encode_parts(
    parts: pa.ListArray, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids for each list of strings, encoding each distinct string only once."""
    dict_array = parts.flatten().dictionary_encode()
    return _concat_lists(
        encode_distinct(dict_array.dictionary).take(dict_array.indices),
        get_lengths(parts),
    )


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive ``lists`` in groups with the sizes given by ``counts``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets(counts)), lists.values)


def _escape_arrow_regex(text: str) -> str:
    """Escape text so that it matches literally in an Arrow regular expression."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _build_decode_table(
    vocab: Mapping[str, int], to_bytes: Callable[[str], bytes]
) -> pa.Array:
    """Build an id-to-bytes lookup table, with null for unused ids and a trailing null sentinel."""
    bytes_by_id = {token_id: to_bytes(token) for token, token_id in vocab.items()}
    return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary())


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model.get("type") != "BPE" or decoder and decoder["type"] != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = ("dropout", "continuing_subword_prefix", "byte_fallback")
    unsupported += ("single_word", "lstrip", "rstrip")
    unsupported += ("normalized",) * (config["normalizer"] is not None)
    sections = [model, *config["added_tokens"]]
    if enabled := [
        option
        for option in unsupported
        if any(section.get(option) for section in sections)
    ]:
        raise ValueError(f"unsupported tokenizer options: {', '.join(enabled)}")
