"""Apply byte-pair encoding (BPE) merges in order, using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree holds `rank * width + i` for the pair that starts at symbol i, and each internal
node holds the minimum of its children. The root therefore identifies the leftmost pair of lowest rank. A merge
changes three leaves: its own, the absorbed symbol's and the left neighbor's. Each update propagates
to the root, so a word of n bytes takes O(n log n) steps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardmart.llm.arrays import (
    fixed_size_slices,
    expand_ranges,
    lengths_to_offsets,
    to_bytes,
    to_lists,
)

NO_SYMBOL = -1
_LEAVES_PER_BATCH = 1 << 16
# With fewer same-width trees than this, vectorization costs more than it saves.
_MIN_BATCH_WORDS = 12


class Merges(NamedTuple):
    """A vocabulary's BPE merge rules. The sentinel rank `len(results)` means that a pair does not merge."""

    byte_tokens: np.ndarray
    """The token id of each byte value."""
    pairs: np.ndarray
    """The `pair_key` of every merge in ascending order, followed by a sentinel larger than any key."""
    ranks: np.ndarray
    """The rank of each entry in `pairs`."""
    results: np.ndarray
    """The token id produced by each merge, indexed by rank."""

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = pair_key(left, right)
        indices = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[indices] == keys, self.ranks[indices], len(self.results)
        )


def pair_key[Token: (int, np.ndarray)](left: Token, right: Token) -> Token:
    """Pack two token ids into one integer key, which is negative if either is `NO_SYMBOL`."""
    return left << 32 | right


def merge_words(words: pa.Array, merges: Merges) -> pa.ListArray:
    """Return each word's tokens after applying merges until no mergeable pair remains."""
    data, offsets = to_bytes(words)
    symbols = merges.byte_tokens[data]
    lengths = np.diff(offsets)
    # Each tree has an extra leaf so that the last symbol's right neighbor is padding.
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    unbatched_words = []
    for width in np.unique(widths[lengths > 1]).tolist():
        same_width_idx = np.flatnonzero(widths == width)
        for chunk in fixed_size_slices(
            len(same_width_idx), max(1, _LEAVES_PER_BATCH // width)
        ):
            batch_idx = same_width_idx[chunk]
            if len(batch_idx) < _MIN_BATCH_WORDS:
                unbatched_words += batch_idx.tolist()
                continue
            rows, positions = expand_ranges(offsets[batch_idx], lengths[batch_idx])
            padded_positions = rows * width + positions - offsets[batch_idx][rows]
            padded = np.full(len(batch_idx) * width, NO_SYMBOL, np.int64)
            padded[padded_positions] = symbols[positions]
            symbols[positions] = _merge_word_batch(padded, width, merges)[
                padded_positions
            ]
    if unbatched_words:
        ranks = dict(zip(merges.pairs.tolist(), merges.ranks.tolist()))
        merged_tokens = merges.results.tolist()
        for word_idx in unbatched_words:
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[span] = _merge_single_word(
                symbols[span].tolist(), ranks, merged_tokens
            )
    is_token = symbols != NO_SYMBOL
    return to_lists(symbols[is_token], lengths_to_offsets(is_token)[offsets])


def _merge_single_word(
    symbols: list[int], ranks: dict[int, int], merged_tokens: list[int]
) -> list[int]:
    """Apply merges to one word. Absorbed symbols become `NO_SYMBOL`."""
    length = len(symbols)
    no_merge_rank = len(merged_tokens)
    width = 1 << length.bit_length()
    symbols = symbols + [NO_SYMBOL]
    next_idx = [*range(1, length + 1), 0]
    prev_idx = [length, *range(length)]
    tree = [no_merge_rank * width] * (2 * width)

    def update_leaf(leaf: int) -> None:
        node = width + leaf
        min_value = (
            ranks.get(pair_key(symbols[leaf], symbols[next_idx[leaf]]), no_merge_rank)
            * width
            + leaf
        )
        while node and tree[node] != min_value:
            tree[node] = min_value
            min_value = min(min_value, tree[node ^ 1])
            node >>= 1

    for leaf in range(length):
        update_leaf(leaf)
    while tree[1] < no_merge_rank * width:
        rank, left = divmod(tree[1], width)
        right = next_idx[left]
        symbols[left], symbols[right] = merged_tokens[rank], NO_SYMBOL
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[right]] = left
        for leaf in (prev_idx[left], right, left):
            update_leaf(leaf)
    return symbols[:length]


def _merge_word_batch(symbols: np.ndarray, width: int, merges: Merges) -> np.ndarray:
    """Apply merges to a batch of words padded to `width`, each with its own tree, one merge per word per iteration."""
    levels = width.bit_length() - 1
    positions = np.arange(len(symbols)).reshape(-1, width)
    next_idx = np.roll(positions, -1, axis=1).ravel()
    prev_idx = np.roll(positions, 1, axis=1).ravel()

    def compute_leaf_values(indices: np.ndarray) -> np.ndarray:
        return merges.ranks_of(
            symbols[indices], symbols[next_idx[indices]]
        ) << levels | indices & (width - 1)

    trees = np.zeros((len(positions), 2 * width), np.int64)
    trees[:, width:] = compute_leaf_values(positions)
    for level_start in (width >> level for level in range(1, levels + 1)):
        children = trees[:, 2 * level_start : 4 * level_start]
        trees[:, level_start : 2 * level_start] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    nodes = trees.ravel()
    active_words = np.arange(len(positions))
    while len(
        active_words := active_words[
            trees[active_words, 1] >> levels < len(merges.results)
        ]
    ):
        roots = trees[active_words, 1]
        left = active_words << levels | roots & (width - 1)
        right = next_idx[left]
        symbols[left], symbols[right] = merges.results[roots >> levels], NO_SYMBOL
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[right]] = left

        changed_leaves = np.stack([prev_idx[left], left, right])
        tree_start = active_words * 2 * width
        node = width | changed_leaves & (width - 1)
        nodes[tree_start + node] = min_values = compute_leaf_values(changed_leaves)
        for _ in range(levels):
            min_values = np.minimum(min_values, nodes[tree_start + (node ^ 1)])
            node >>= 1
            nodes[tree_start + node] = min_values
    return symbols
