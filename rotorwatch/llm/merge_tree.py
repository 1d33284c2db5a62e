"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf stores ``rank * width + position`` for the pair starting at that position, and each
internal node stores the minimum of its children, so the root is the leftmost lowest-ranked pair. A
merge updates three leaves and their paths to the root, so a word of n symbols takes O(n log n).

Symbols form a circular linked list with a ``GAP`` sentinel, which never merges.
"""

from collections.abc import Sequence

import numpy as np

from rotorwatch.llm.arrays import offsets, concat_ranges, slice_by_weight

GAP = -1
# Below this many words of the same width, a per-word loop is faster than the vectorized merge.
MIN_VECTORIZED_WORDS = 32
_CELLS_PER_BATCH = 1 << 16
_SLOT_BITS = 20
# The multiplier of Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


class MergeTable:
    """A tokenizer's merge rules as ``(left, right, result)`` token ids, in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._unmergeable = len(merges)
        self._results = np.array([result for _, _, result in merges], np.int64)
        self._ranks = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        entries = [
            *sorted(self._ranks.items()),
            (np.iinfo(np.int64).max, self._unmergeable),
        ]
        self._sorted_pairs, self._sorted_ranks = np.array(entries).T.copy()
        # Each slot stores the index of the pair that hashes to it, or -1 on a hash collision.
        slots = _hash_to_slots(self._sorted_pairs)
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(slots)), -1
        )

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words of length ``sizes``. Return the tokens and the count per word."""
        merged = symbols.astype(np.int64)
        word_offsets = offsets(sizes)
        depths = np.frexp(sizes)[1]
        for depth in np.unique(depths[sizes > 1]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            width = 1 << depth
            for batch_slice in slice_by_weight(
                np.full(len(word_indices), width), _CELLS_PER_BATCH
            ):
                batch_indices = word_indices[batch_slice]
                positions = concat_ranges(
                    word_offsets[batch_indices], sizes[batch_indices]
                )
                is_symbol = np.arange(width) < sizes[batch_indices, None]
                words = np.full(is_symbol.shape, GAP)
                words[is_symbol] = merged[positions]
                if len(batch_indices) < MIN_VECTORIZED_WORDS:
                    words = np.array(
                        [self._merge_word(word) for word in words.tolist()]
                    )
                else:
                    self._merge_side_by_side(words)
                merged[positions] = words[is_symbol]
        is_token = merged != GAP
        return merged[is_token].astype(np.int32), np.diff(
            offsets(is_token)[word_offsets]
        )

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Merge one word padded to a power of two, replacing consumed symbols with ``GAP``."""
        width = len(symbols)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            pair = (symbols[pos] << 32) + symbols[next_pos[pos]]
            return self._ranks.get(pair, self._unmergeable) * width + pos

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._unmergeable * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self._results[rank]), GAP
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos, right_pos):
                node = width + changed_pos
                tree[node] = compute_leaf(changed_pos)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return symbols

    def _merge_side_by_side(self, words: np.ndarray) -> None:
        """Vectorized, in-place :meth:`_merge_word`: each iteration applies one merge per word."""
        num_words, width = words.shape
        symbols = words.reshape(-1)
        positions = np.arange(words.size).reshape(words.shape)
        next_pos, prev_pos = (
            np.roll(positions, shift, axis=1).reshape(-1) for shift in (-1, 1)
        )

        trees = np.empty((num_words, 2 * width), np.int64)
        trees[:, width:] = self._leaves(symbols, next_pos, positions, width)
        for level in reversed(range(width.bit_length() - 1)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes, starts = trees.reshape(-1), positions[:, 0]
        while len(starts := starts[nodes[2 * starts + 1] < self._unmergeable * width]):
            tree_offsets = 2 * starts
            rank, pos = np.divmod(nodes[tree_offsets + 1], width)
            pos += starts
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = self._results[rank], GAP
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos, right_pos):
                node = changed_pos - starts + width
                min_values = self._leaves(symbols, next_pos, changed_pos, width)
                for _ in range(width.bit_length() - 1):
                    nodes[tree_offsets + node] = min_values
                    min_values = np.minimum(
                        min_values, nodes[tree_offsets + (node ^ 1)]
                    )
                    node >>= 1
                nodes[tree_offsets + 1] = min_values

    def _leaves(
        self,
        symbols: np.ndarray,
        next_pos: np.ndarray,
        positions: np.ndarray,
        width: int,
    ) -> np.ndarray:
        pairs = (symbols[positions] << 32) + symbols[next_pos[positions]]
        indices = self._places[_hash_to_slots(pairs)].astype(np.int64)
        is_collision = indices < 0
        indices[is_collision] = np.searchsorted(self._sorted_pairs, pairs[is_collision])
        ranks = self._sorted_ranks[
            np.where(self._sorted_pairs[indices] == pairs, indices, -1)
        ]
        return ranks * width + (positions & width - 1)
