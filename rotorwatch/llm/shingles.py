"""Compute the distinct word n-grams (shingles) of texts as hashes of ``HASH_BITS`` bits.

Hash collisions only matter between the shingles of two documents being compared. For two
20,000-word documents, the probability that the overlap is off by one is about 1e-8.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rotorwatch.llm.arrays import (
    get_lengths,
    offsets,
    concat_ranges,
    find_runs,
    slice_by_weight,
)

HASH_BITS = 56
_TEXT_BYTES_PER_CHUNK = 1 << 20
# The increment and the first multiplier of the SplitMix64 generator.
_START = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def compute_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of all texts in one flat array, and the size of each set.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``ngram_size`` words produces one shingle of all its words; a text with no words produces none.
    """
    chunks = [
        (np.zeros(0, np.int64),) * 2,
        *_iter_shingle_set_chunks(texts, ngram_size),
    ]
    hashes, sizes = map(np.concatenate, zip(*chunks))
    return hashes, sizes


def shingle_count(text: Column | str, ngram_size: int) -> Column:
    """Return the number of distinct shingles in ``text``."""

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        sizes = [sizes for _, sizes in _iter_shingle_set_chunks(texts, ngram_size)]
        return pa.chunked_array(sizes, pa.int64()).combine_chunks()

    return count_shingles(text)


def _iter_shingle_set_chunks(
    texts: pa.Array, ngram_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in slice_by_weight(get_lengths(texts), _TEXT_BYTES_PER_CHUNK):
        word_hashes, n_words = _hash_words(texts[chunk])
        counts = np.maximum(n_words - ngram_size + 1, np.minimum(n_words, 1))
        # Zero-pad each text so that a short text still produces one full shingle.
        starts = offsets(n_words + ngram_size)
        padded = np.zeros(starts[-1] + ngram_size, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = word_hashes
        state = np.full(starts[-1], _START)
        for offset in range(ngram_size):
            state = (
                state ^ state >> 32 ^ padded[offset : offset + len(state)]
            ) * _MULTIPLIER
        hashes = (state[concat_ranges(starts[:-1], counts)] >> 64 - HASH_BITS).view(
            np.int64
        )
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            text_hashes.sort()
        text_ids = np.repeat(np.arange(len(counts)), counts)
        unique_indices, _ = find_runs(text_ids, hashes)
        yield hashes[unique_indices], np.bincount(
            text_ids[unique_indices], minlength=len(counts)
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.list_flatten(tokens).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    codes = encoded.indices.to_numpy()
    is_word = (get_lengths(encoded.dictionary) > 0)[codes]
    text_ids = np.repeat(np.arange(len(texts)), get_lengths(tokens))
    return hashes[codes[is_word]], np.bincount(text_ids[is_word], minlength=len(texts))
