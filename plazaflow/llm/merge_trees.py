"""Apply byte-pair encoding (BPE) merges with a segment tree over the ranks of adjacent pairs.

A leaf holds the rank of the pair that starts at its position, with the position in the low bits. Every internal node
holds the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three
leaves and their O(log n) ancestors. Short words of similar length are merged in vectorized batches, one tree per array
row. Long words are too rare to benefit from batching, so they run through the same algorithm one at a time.
"""

import numpy as np
import pandas as pd

from plazaflow.llm.arrays import counts_to_offsets, concat_ranges, row_sums

NO_SYMBOL = -1
NO_RANK = (1 << 31) - 1
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
# Maximum tree depth for batched merging, and the number of leaves per batch.
DEPTH_IN_STEP, LEAVES_IN_STEP = 6, 1 << 16


class MergeRules:
    """BPE rules from (left id, right id, merged id) rows in ascending rank. For duplicate pairs, the last rule is used."""

    def __init__(self, rules: np.ndarray):
        pair_keys = pd.Index(self._pairs(rules[:, 0], rules[:, 1]))
        keep_mask = ~pair_keys.duplicated(keep="last")
        self._index = pair_keys[keep_mask]
        self.merged = rules[keep_mask, 2]
        self.ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(rules[keep_mask].tolist())
        }

    @staticmethod
    def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32) | right

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._index.get_indexer(self._pairs(left, right))
        return (np.where(ranks < 0, NO_RANK, ranks) << POSITION_BITS) | positions


class MinSegmentTrees:
    """Equal-sized segment trees stored in one array. Leaf indices are global across trees; node 1 is each tree's root."""

    def __init__(self, leaf_values: np.ndarray, depth: int):
        self._width = width = 1 << depth
        self._levels = np.arange(depth + 1)
        nodes = np.empty((len(leaf_values) // width, 2 * width), np.int64)
        nodes[:, width:] = leaf_values.reshape(-1, width)
        while width := width // 2:
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        self.roots = nodes[:, 1]
        self.nodes = nodes.reshape(-1)

    def update(self, leaf_indices: np.ndarray, values: np.ndarray) -> None:
        """Set at most one leaf per tree. Ancestors get the running minimum of the new value and the path's siblings."""
        local_indices = leaf_indices % self._width
        path = 2 * (leaf_indices - local_indices)[:, None] + (
            (local_indices + self._width)[:, None] >> self._levels
        )
        leaf_and_siblings = np.column_stack((values, self.nodes[path[:, :-1] ^ 1]))
        self.nodes[path] = np.minimum.accumulate(leaf_and_siblings, axis=1)


def _merge_word_batch(symbols: np.ndarray, depth: int, rules: MergeRules) -> None:
    """Apply merges in place to a batch of words, each padded to ``2 ** depth`` with ``NO_SYMBOL`` on both sides."""
    positions = np.arange(len(symbols))
    prev_pos, next_pos = positions - 1, positions + 1
    trees = MinSegmentTrees(
        rules.leaves(symbols, np.roll(symbols, -1), positions), depth
    )
    while len(best_pairs := trees.roots[trees.roots < NO_RANK << POSITION_BITS]):
        left = best_pairs & POSITION_MASK
        right = next_pos[left]
        predecessor = prev_pos[left]
        successor = next_pos[right]
        symbols[left] = merged_ids = rules.merged[best_pairs >> POSITION_BITS]
        symbols[right] = NO_SYMBOL
        next_pos[left], prev_pos[successor] = successor, left
        trees.update(right, right | (NO_RANK << POSITION_BITS))
        trees.update(left, rules.leaves(merged_ids, symbols[successor], left))
        trees.update(
            predecessor, rules.leaves(symbols[predecessor], merged_ids, predecessor)
        )


def _merge_single_word(symbols: np.ndarray, depth: int, rules: MergeRules) -> None:
    """Apply merges in place to a single word, padded as for ``_merge_word_batch``."""
    positions = np.arange(len(symbols))
    word = symbols.tolist()
    prev_pos = (positions - 1).tolist()
    next_pos = (positions + 1).tolist()
    nodes = MinSegmentTrees(
        rules.leaves(symbols, np.roll(symbols, -1), positions), depth
    ).nodes.tolist()
    while (rank := nodes[1] >> POSITION_BITS) < NO_RANK:
        left = nodes[1] & POSITION_MASK
        right = next_pos[left]
        word[left], word[right] = int(rules.merged[rank]), NO_SYMBOL
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for leaf in (prev_pos[left], left, right):
            node = len(word) + leaf
            min_value = (
                rules.ranks.get((word[leaf], word[next_pos[leaf]]), NO_RANK)
                << POSITION_BITS
                | leaf
            )
            while node and nodes[node] != min_value:
                nodes[node] = min_value
                node, min_value = node >> 1, min(min_value, nodes[node ^ 1])
    symbols[:] = word


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent pairs within each word until no rule applies, and return the token ids and word offsets."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    depths = np.ceil(np.log2(lengths + 2)).astype(int)
    for depth in np.unique(depths[lengths > 1]).tolist():
        word_indices = np.flatnonzero((depths == depth) & (lengths > 1))
        merge_fn, batch_size = (
            (_merge_word_batch, LEAVES_IN_STEP >> depth)
            if depth <= DEPTH_IN_STEP
            else (_merge_single_word, 1)
        )
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            source_indices = concat_ranges(offsets[batch], lengths[batch])
            target_indices = concat_ranges(
                (np.arange(len(batch)) << depth) + 1, lengths[batch]
            )
            padded_symbols = np.full(len(batch) << depth, NO_SYMBOL)
            padded_symbols[target_indices] = symbols[source_indices]
            merge_fn(padded_symbols, depth, rules)
            symbols[source_indices] = padded_symbols[target_indices]
    keep_mask = symbols != NO_SYMBOL
    return symbols[keep_mask].astype(np.int32), counts_to_offsets(
        row_sums(keep_mask, offsets)
    )
